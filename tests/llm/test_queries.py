"""Tests for the queries and the corpus pipeline, using their production parameters."""

import re

import pandas as pd
import pytest

import corpus_pipeline
from rollbook import scratch
from rollbook.llm import queries, queries_sql
from rollbook.scratch import materialize
from tests.compare import assert_same_table, run_duckdb, rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

REFERENCE_SQL = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
}


@pytest.fixture
def corpus(data):
    return str(data / "sf0.01")


def join_with_documents(result_df, corpus):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{corpus}/documents.parquet"))
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_same_table(
        query(spark, corpus).toArrow(), run_duckdb(corpus, REFERENCE_SQL[query])
    )


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, corpus):
    predictions = join_with_documents(
        queries.predicted_languages(spark, corpus), corpus
    )
    held_out = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert len(predictions) == 1000 and 200 < len(held_out) < 300
    assert accuracy > 0.98 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.05
    )


@pytest.mark.parametrize("query", [queries.source_mix, queries.exact_duplicate_groups])
def test_native_query_plans_avoid_python_and_cross_joins(
    spark, corpus, query, monkeypatch, capsys
):
    original_stored = scratch._stored
    monkeypatch.setattr(
        scratch, "_stored", lambda df, *args: df.explain() or original_stored(df, *args)
    )
    query(spark, corpus).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2
    assert not re.findall("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_each_stage_removes_expected_documents(spark):
    languages = list(SYLLABLES) * 100
    clean_rows = [
        (n, generate_text(300, n, languages[n]), languages[n], "ab"[n % 5 > 0])
        for n in range(300)
    ]
    duplicate = (400, f" {clean_rows[7][1]}")
    near_duplicate = (401, f"{clean_rows[8][1]} and more")
    docs = documents(
        spark,
        [
            *clean_rows,
            duplicate,
            near_duplicate,
            *EDGE_CASE_ROWS[:3],
            *EDGE_CASE_ROWS[-5:],
        ],
    )
    remaining_ids = [rows(docs, "doc_id")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, "unused"))
        assert filtered_df.dtypes == docs.dtypes
        docs, remaining_ids = filtered_df, [*remaining_ids, rows(filtered_df, "doc_id")]

    removed_ids = [
        {n for (n,) in set(remaining_ids[step]) - set(remaining_ids[step + 1])}
        for step in range(4)
    ]
    assert (
        removed_ids[:3] == [{1000, 1001, 1002}, {7}, {401}]
        and remaining_ids[2].count((2001,)) == 1
    )
    source_counts = dict(rows(docs.groupBy("source").count()))
    assert source_counts["b"] / source_counts["a"] < 3.2

    sequences_df = corpus_pipeline.pack(spark, docs, "unused")
    assert (
        rows(sequences_df.selectExpr("inline(pieces)").where("start = 0"), "doc_id")
        == remaining_ids[-1]
    )


def test_main_prints_output_path_and_reuses_result(
    spark, tmp_path, monkeypatch, capsys, caplog
):
    caplog.set_level("INFO", "rollbook")
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    documents(spark, [(1, "a b"), (2, "ab")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for _ in range(2):
        corpus_pipeline.main(
            ["--corpus", str(tmp_path), "--output", str(tmp_path / "out")]
        )
    first_path, second_path = capsys.readouterr().out.splitlines()
    assert (
        first_path.endswith(second_path.partition("/out/")[2])
        and caplog.text.count("is complete") == 1
    )
    assert rows(spark.read.parquet(second_path), "doc_id") == [(1,)]


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
