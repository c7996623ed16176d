"""Parse raw input lines into DataFrames without loading them into a store."""

from pyspark.sql import DataFrame

from rollbook.operators.frames import extend
from rollbook.operators.skew import repartition_if_small
from rollbook.plans.grades import GRADE_FORMAT, parse_bands
from rollbook.plans.roster import ROSTER_FORMAT, coalesce_mark_columns
from rollbook.sources.delimited import DelimitedFormat
from rollbook.sources.journal import Journal
from rollbook.tables import POSITION_KEY, Table

REJECTED_HEADERS = Table(
    "refused_headers",
    {"kind": "STRING", "file_id": "BIGINT", "fault": "STRING", "header_line": "BIGINT"},
    key=("kind", "file_id", "fault"),
)


def _resolve_layouts(
    lines: DataFrame, file_format: DelimitedFormat, kind: str, journal: Journal
) -> DataFrame:
    layouts = file_format.layouts(lines)
    journal.set_aside(
        REJECTED_HEADERS, extend(layouts.filter("fault IS NOT NULL"), kind=f"'{kind}'")
    )
    return layouts


def read_rosters(lines: DataFrame, journal: Journal) -> DataFrame:
    """Parse roster lines into sixteen trimmed fields, recording invalid headers in the journal."""
    layouts = _resolve_layouts(lines, ROSTER_FORMAT, "roster", journal)
    return coalesce_mark_columns(
        ROSTER_FORMAT.rows(repartition_if_small(lines, POSITION_KEY), layouts)
    )


def read_grades(lines: DataFrame, journal: Journal) -> DataFrame:
    """Parse grade lines into typed bands, recording invalid headers in the journal."""
    return parse_bands(
        lines, _resolve_layouts(lines, GRADE_FORMAT, "grade", journal)
    ).drop("blame")
