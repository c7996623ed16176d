from datetime import date
from pathlib import Path

import pytest

from rollbook import scratch
from rollbook.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from rollbook.sources.parquet_store import ParquetStore
from rollbook.tables import MARKS, STUDENTS
from tests.compare import rows
from tests.samples import populate_store, make_table_df


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def make_failing_marks_df(spark):
    score_expr = "int(if(id = 39, raise_error('a lost task'), id)) AS score"
    return spark.range(40, numPartitions=4).selectExpr(
        "id AS student_id", "1 AS subject_id", score_expr
    )


def test_failed_append_is_not_visible_and_does_not_block_next_append(spark, store):
    with pytest.raises(Exception, match="a lost task"):
        store.append(MARKS, make_failing_marks_df(spark))
    populate_store(store, marks=[(1, 1, 50)])
    assert rows(store.read(MARKS)) == [(1, 1, 50)]


def test_compaction_preserves_rows_and_retains_superseded_folders(store):
    for subject_id in (1, 2):
        populate_store(store, marks=[(1, subject_id, 50)])
    store.compact(MARKS)
    assert (store.folder_count(MARKS), store.count(MARKS)) == (1, 2)
    assert len(store.superseded(MARKS)) == 2


def test_writes_to_cloned_store_do_not_modify_base(spark, tmp_path):
    base_marks_path = str(tmp_path / "base" / "marks.parquet")
    make_table_df(spark, MARKS, [(1, 1, 50)]).write.parquet(base_marks_path)
    cloned_store = ParquetStore(
        spark, str(tmp_path / "copy"), base=str(tmp_path / "base")
    )
    populate_store(cloned_store, marks=[(2, 1, 60)])
    assert [cloned_store.clear(MARKS), cloned_store.count(MARKS)] == [2, 0]
    assert rows(spark.read.parquet(base_marks_path)) == [(1, 1, 50)]


def get_first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(1))
    first_path = get_first_input_file(first_df)
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert rows(second_df) == [(1,)] and not first_path.exists()


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_path = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        inner_path = get_first_input_file(materialize(spark.range(1)))
        assert inner_path.exists() and inner_path.is_relative_to(
            get_checkpoint_folder(spark)
        )
    assert outer_path.exists() and not inner_path.exists()


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)
