"""Small test corpora. All texts are synthetic."""

import random

import numpy as np

from rollbook.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "en": "th er on an re ing sh wh ly ou".split(),
    "de": "sch ein ung keit ü ach ver ge tz ß".split(),
    "es": "ción os ñ que ado ll rr ez í ga".split(),
}

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """score Start kept keep_id row row_key own:text digest slot weight lane bucket shard
n_tokens class_id place text_hash draw offset guess size a.b""".split()


def words(count, seed, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(word_count, seed, lang="en"):
    return " ".join(words(word_count, seed, lang))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!… 123",
    "it's 1.5, a.b,c  two  spaces \n\n\nand a tail  ",
    "a\n\n<|endoftext|> b <s> </s> ▁ ▁c",
    "no  break  　 \u0085 x\x1c \x00 y\r\n",
    "日本語 の テキスト。 😀 Éß",
    "z" * 3000,
]
LONG_TEXT = generate_text(170_000, "long")

# Edge-case texts, a very long text, a null ID, an ID with two texts and a duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (-(2**62), LONG_TEXT),
    (None, generate_text(30, "no id")),
    (2000, generate_text(30, "one")),
    (2000, generate_text(30, "other")),
    *[(2001, generate_text(30, "twice"))] * 2,
]


def documents(spark, records, num_partitions=3):
    """Build a DataFrame from ``(id, text[, lang[, source]])`` tuples, adding conflicting columns."""
    padded_records = [(*record, None, None)[:4] for record in records]
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_local_df(spark, padded_records, DOCUMENT_SCHEMA)
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def sort_rows(records):
    """Sort tuples in the same order as ``tests.compare.rows``."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
