"""Exact deduplication by tree-merging sorted runs of digests, using only Spark built-in functions.

Each input partition produces one run, sorted by digest. Runs are merged along a binomial tree: in
round n, a run's target is its own number with the n-th base-``fan_in`` digit cleared. Each merge
leaves one entry per text, holding the best row so far and the number of copies. No merge therefore
sees more than ``fan_in`` entries for a text, however often it is duplicated. Merged runs are
partitioned by digest, so the final merge is not a bottleneck either.
"""

from pyspark.sql import DataFrame

from rollbook.functions.text import quote_literal
from rollbook.llm.corpus import ROW_KEY, rows_with_keys, select_texts
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.skew import lookup_join
from rollbook.scratch import materialize, materialise_with_metrics

ASCII_WHITESPACE = " \t\n\v\f\r"

# The witness column (byte length and a second hash) guards against digest collisions.
_DEDUP_KEY = ["digest", "witness"]


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: str = ASCII_WHITESPACE, fan_in: int = 8
) -> DataFrame:
    """Group texts that are identical after removing ``ignored_chars``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for
    each row. Exactly one row per group is kept, even among identical rows: the one with the most
    code points, with ties broken by smallest id (nulls last). Null, empty and blank texts form a
    single group.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    entries, max_run_id = materialise_with_metrics(
        _build_sorted_runs(docs, ignored_chars), "coalesce(max(run), 0)"
    )
    runs = _merge_sorted_runs(entries, fan_in)
    span = fan_in
    while span <= max_run_id:
        span *= fan_in
        runs = _merge_sorted_runs(runs, span)
    duplicate_groups = runs.filter("copies > 1").selectExpr(
        *_DEDUP_KEY, "best AS keeper", "copies AS size"
    )
    return lookup_join(entries, materialize(duplicate_groups), _DEDUP_KEY).selectExpr(
        "best.doc_id",
        "coalesce(keeper, best).doc_id AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(keeper, best).row = best.row AS kept",
        "lower(hex(digest)) AS text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = ASCII_WHITESPACE
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return rows_with_keys(
        docs, find_exact_duplicates(docs, ignored_chars).filter("kept")
    )


def _build_sorted_runs(docs: DataFrame, ignored_chars: str) -> DataFrame:
    # Literal replace() operates on bytes and is several times faster than a regular expression.
    normalised_text = "text"
    for character in ignored_chars:
        normalised_text = f"replace({normalised_text}, {quote_literal(character)}, '')"
    texts = select_texts(docs, f"{ROW_KEY} AS row_key")
    entries = extend(texts, chars="length(text)", normal=normalised_text).selectExpr(
        "row_key",
        "bigint(spark_partition_id()) AS run",
        "unhex(sha2(normal, 256)) AS digest",
        "struct(octet_length(normal) AS bytes, xxhash64(normal) AS hash) AS witness",
        """struct(-chars AS shortness, doc_id IS NULL AS lacks_id, doc_id,
                  monotonically_increasing_id() AS row) AS best""",
        "1L AS copies",
    )
    return entries.sortWithinPartitions("digest")


def _merge_sorted_runs(runs: DataFrame, span: int) -> DataFrame:
    """Merge the runs in each block of ``span`` consecutive run numbers into the block's first run.

    Spark uses sort-based aggregation for ``min`` over a struct, so each task reads its runs as one
    ordered stream.
    """
    reassigned = runs.selectExpr(
        f"run - run % {span} AS run", *_DEDUP_KEY, "best", "copies"
    )
    return aggregate_by(
        reassigned, ["run", *_DEDUP_KEY], best="min(best)", copies="sum(copies)"
    )
