"""Helpers for reading corpus tables and selecting rows from them."""

from pyspark.sql import DataFrame, SparkSession

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "coalesce(make_valid_utf8(CAST(text AS STRING)), '')"

# Includes a hash of the text to distinguish rows with the same id.
ROW_KEY = f"concat_ws(':', hex(xxhash64({TEXT})), hex({DOC_ID}))"

_INPUT_COLUMN_PREFIX = "own:"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null, valid UTF-8 ``text``, and any extra SQL expressions."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text", *extra_exprs)


def prefix_columns(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Append SQL expressions, and prefix the input columns to avoid name collisions."""
    df = docs.selectExpr("*", *extra_exprs)
    return df.toDF(
        *(_INPUT_COLUMN_PREFIX + name for name in docs.columns),
        *df.columns[len(docs.columns) :],
    )


def restore_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unprefix the input columns and append ``result_cols``, replacing any with the same name."""
    input_cols = [
        c
        for c in df.columns
        if c.startswith(_INPUT_COLUMN_PREFIX)
        and c[len(_INPUT_COLUMN_PREFIX) :].lower() not in result_cols
    ]
    selected = df.select(
        *(f"`{name.replace('`', '``')}`" for name in input_cols), *result_cols
    )
    return selected.toDF(
        *(name.removeprefix(_INPUT_COLUMN_PREFIX) for name in input_cols), *result_cols
    )


def rows_with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys``."""
    keyed_docs = prefix_columns(docs, f"{ROW_KEY} AS row_key").dropDuplicates(
        ["row_key"]
    )
    return restore_columns(
        keyed_docs.join(keys.select("row_key"), "row_key", "left_semi")
    )
