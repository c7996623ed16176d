import pytest

from rollbook.llm.stages import run_stages
from rollbook.scratch import materialize
from rollbook.sources.folders import Folder
from tests.compare import rows
from tests.llm.corpora import documents


@pytest.fixture
def add_documents(spark, tmp_path):
    def append_documents(ids):
        docs = documents(spark, [(n, f"text {n}") for n in ids])
        docs.write.parquet(str(tmp_path / "documents.parquet"), "append")

    append_documents(range(1, 12))
    return append_documents


@pytest.fixture
def run(spark, tmp_path, add_documents):
    """Return a function that runs one stage per divisor, dropping ids that are multiples of it.

    The function returns the divisors of the executed stages and the remaining ids.
    """

    def run_pipeline(*divisors, failing=None, **options):
        executed_stages = []

        def make_stage(divisor):
            def drop_multiples(spark, docs, corpus):
                executed_stages.append(divisor)
                fault_expr = f"assert_true(doc_id != 7 OR {divisor != failing}, 'made-up fault') IS NULL"
                return docs.filter(f"doc_id % {divisor} != 0 AND {fault_expr}")

            return f"by_{divisor}", drop_multiples

        stages = [*map(make_stage, divisors)]
        output_dir = str(tmp_path / "out")
        result_df = spark.read.parquet(
            run_stages(spark, stages, str(tmp_path), output_dir, **options)
        )
        return executed_stages, [n for (n,) in rows(result_df, "doc_id")]

    return run_pipeline


def test_resumes_from_failed_stage(run):
    with pytest.raises(Exception, match="made-up fault"):
        run(2, 3, 5, failing=3)
    assert run(2, 3, 5) == ([3, 5], [1, 7, 11])
    assert run(2, 3, 5) == ([], [1, 7, 11])


def test_recomputes_when_input_files_or_stages_change(run, add_documents):
    assert run(2, 3) == ([2, 3], [1, 5, 7, 11])
    assert run(5, 3) == ([5, 3], [1, 2, 4, 7, 8, 11])
    add_documents([13])
    assert run(2, 3) == ([2, 3], [1, 5, 7, 11, 13])


def test_run_deletes_only_its_own_intermediate_results(run, tmp_path):
    run(2, 3, keep_all=True)
    assert run(2, 3, 5, 7) == ([5, 7], [1, 11])
    retained_stages = sorted(
        marker.parts[-3] for marker in tmp_path.glob("out/*/*/_SUCCESS")
    )
    assert retained_stages == ["by_2", "by_3", "by_7"]


def test_deletes_scratch_tables_when_stage_ends(spark, tmp_path, add_documents):
    scratch_files = []

    def copy_stage(spark, docs, corpus):
        scratch_files.extend((materialized_df := materialize(docs)).inputFiles())
        return materialized_df

    result_path = run_stages(
        spark, [("copy", copy_stage)], str(tmp_path), str(tmp_path / "out")
    )
    assert spark.read.parquet(result_path).count() == 11
    assert scratch_files and not any(
        Folder(spark, file).exists() for file in scratch_files
    )
