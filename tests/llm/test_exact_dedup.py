import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rollbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows


def insert_random_whitespace(text, seed):
    rng = random.Random(seed)
    return "".join(char + rng.choice(["", "", *" \t\n\v\f\r"]) for char in text)


CORPUS = [
    *EDGE_CASE_ROWS,
    *(
        (n, insert_random_whitespace("hot" if n % 3 == 0 else f"text{n % 40}", n))
        for n in range(150)
    ),
    (None, "a b"),
    (300, "a\tb"),
    (301, "a b"),
    (302, "A b"),
    (303, "😀é "),
    (304, "😀é  "),
]


def group_duplicates(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    for members in groups.values():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
    return groups


@pytest.mark.parametrize("partitions, fan_in", [(1, 8), (9, 2), (10, 3)])
def test_duplicate_groups_match_reference_for_any_merge_tree(
    spark, scattered, partitions, fan_in
):
    expected = [
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            sha256(normalised_text.encode()).hexdigest(),
        )
        for normalised_text, members in group_duplicates(CORPUS).items()
        for rank, (doc_id, _) in enumerate(members)
    ]
    result_df = find_exact_duplicates(
        documents(spark, CORPUS, partitions), fan_in=fan_in
    )
    assert rows(result_df.drop("row_key")) == sort_rows(expected)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, CORPUS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        m[0] for m in group_duplicates(CORPUS).values()
    )


def test_handles_empty_input(spark):
    assert rows(drop_exact_duplicates(documents(spark, []))) == []
