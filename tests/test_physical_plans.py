"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest
from rollbook.queries import analysis, intake, monitoring, publishing, upkeep
from rollbook.tables import STUDENTS

_MAX_JIT_METHOD_BYTES = 8000
REPORTS = [
    intake.misspelt_departments,
    intake.roster_file_check,
    publishing.student_gpa,
    publishing.student_transcripts,
    publishing.students_without_gpa,
    analysis.band_coverage,
    analysis.regrade_impact,
    analysis.subject_pair_correlation,
    upkeep.check_foreign_keys,
    monitoring.open_rejections,
]


@pytest.fixture
def plan(spark, data, capsys):
    def explain(query, mode="formatted"):
        query(spark, str(data / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [intake.roster_marks, intake.read_roster_files])
def test_codegen_methods_stay_below_jit_size_limit(plan, configured, query):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(query, "codegen"))
    assert max(map(int, method_sizes)) < _MAX_JIT_METHOD_BYTES


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    gpa_plan = plan(publishing.student_gpa)
    assert "ReadSchema: struct<subject_id:bigint>" in gpa_plan
    assert re.search(r"PushedFilters: .*IsNotNull\(score\)", gpa_plan)
    distinct_students_plan = plan(intake.approx_distinct_students)
    assert (
        "ReadSchema: struct<exported_at:timestamp_ntz,student_id:string>"
        in distinct_students_plan
    )
    rejections_plan = plan(monitoring.open_rejections)
    assert re.search(r"PushedFilters: .*EqualTo\(entity,student\)", rejections_plan)
