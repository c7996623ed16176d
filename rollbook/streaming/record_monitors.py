"""Live tables over the marks and roster streams."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import extend, aggregate_by
from rollbook.plans.report import (
    GPA_EXPR,
    POINT_AGGREGATES,
    join_grade_bands,
    filter_known_subjects,
)
from rollbook.plans.roster import ROSTER_RULES, validate_and_group_by_student
from rollbook.streaming.live_table import LiveTable
from rollbook.tables import Table


class CurrentGpa(LiveTable):
    """Running GPA per student over a stream of marks. The state is a count and a sum per student."""

    table = Table(
        "current_gpa",
        {
            "student_id": "BIGINT",
            "pair_count": "BIGINT",
            "points_sum": "DECIMAL(18,1)",
            "gpa": "DECIMAL(4,2)",
        },
        key=("student_id",),
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        subjects: DataFrame,
        grade_bands: DataFrame,
    ):
        super().__init__(spark, location)
        self._subjects = subjects
        self._bands = grade_bands.filter("gpa IS NOT NULL")

    def _changes(self, stream: DataFrame) -> DataFrame:
        graded_marks = join_grade_bands(
            filter_known_subjects(stream, self._subjects), self._bands
        )
        totals = aggregate_by(graded_marks, ["student_id"], **POINT_AGGREGATES)
        return extend(totals, points_sum="total_tenths * 0.1", gpa=GPA_EXPR)


class RosterQuality(LiveTable):
    """Row and file counts by export date and first failed rule, over a stream of complete files.

    Counts are stored per file, so late or redelivered files are counted exactly once. The daily
    table is rebuilt from the per-file counts after every micro-batch.
    """

    table = Table(
        "quality_by_file",
        {
            "file_id": "BIGINT",
            "export_date": "DATE",
            "verdict": "STRING",
            "row_count": "BIGINT",
        },
        key=("file_id", "export_date", "verdict"),
    )
    daily = Table(
        "quality_by_day",
        {
            "export_date": "DATE",
            "verdict": "STRING",
            "row_count": "BIGINT",
            "file_count": "BIGINT",
        },
        key=("export_date", "verdict"),
    )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        validated_df = extend(
            validate_and_group_by_student(changes).rows(),
            export_date="date(exported_at)",
            verdict=f"coalesce({ROSTER_RULES.first_broken()}, 'valid')",
        )
        super()._apply(
            aggregate_by(validated_df, self.table.key, row_count="count(*)"), batch_id
        )
        file_counts = self._latest()
        daily_counts = aggregate_by(
            file_counts,
            self.daily.key,
            row_count="sum(row_count)",
            file_count="count(*)",
        )
        self._store.replace(self.daily, daily_counts)

    def read(self) -> DataFrame:
        return self._store.read_or_empty(self.daily)
