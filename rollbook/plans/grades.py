"""Parse and validate incoming grade files."""

from pyspark.sql import DataFrame

from rollbook.functions.numbers import (
    is_decimal,
    parse_leading_decimal,
    parse_leading_integer,
)
from rollbook.functions.text import fits_width, comma_join, trim_to_null
from rollbook.operators.frames import extend
from rollbook.operators.groups import KeyGroups
from rollbook.operators.ordering import first_per_key
from rollbook.operators.rules import Rules
from rollbook.operators.skew import lookup_join
from rollbook.sources.delimited import DelimitedFormat
from rollbook.tables import (
    GRADE_BANDS,
    GRADE_CODE_WIDTH,
    GRADE_FIELDS,
    MAX_POINTS,
    MAX_SCORE,
    MIN_POINTS,
    MIN_SCORE,
    POSITION_KEY,
)

GRADE_FORMAT = DelimitedFormat(required=GRADE_FIELDS)

BAND_RULES = Rules(
    range=f"{MIN_SCORE} <= low AND low <= high AND high <= {MAX_SCORE}",
    gpa=f"points BETWEEN {MIN_POINTS} AND {MAX_POINTS}",
    id="id IS NOT NULL",
    too_long=" AND ".join(
        fits_width(column, width) for column, width in GRADE_BANDS.widths.items()
    ),
)
_ERROR_FIELD = f"""CASE fault
    WHEN 'range' THEN 'percentage_range' WHEN 'gpa' THEN 'gpa_equivalent' WHEN 'id' THEN 'grade_id'
    ELSE if({fits_width("grade_code", GRADE_CODE_WIDTH)}, 'grade_label', 'grade_code') END"""


def _parse_range_bound(index: int) -> str:
    raw_bound = f"get(split(percentage_range, '-'), {index})"
    bound = f"coalesce({trim_to_null(raw_bound)}, '0')"
    return f"if({raw_bound} IS NOT NULL AND {is_decimal(bound)}, double({bound}), NULL)"


def parse_bands(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each data line into a typed grade band.

    Invalid lines carry the first failed rule in ``fault`` and the error details in ``blame``.
    Ranges have the form ``min-max``; an empty bound defaults to 0. Values are validated before rounding.
    """
    bands = extend(
        GRADE_FORMAT.rows(lines, layouts, "line"),
        id=parse_leading_integer("grade_id"),
        low=_parse_range_bound(0),
        high=_parse_range_bound(1),
        points=parse_leading_decimal("gpa_equivalent"),
    )
    bands = extend(BAND_RULES.check(bands), fault=BAND_RULES.first_broken())
    map_entries = comma_join(f"'{field}', {field}" for field in GRADE_FIELDS)
    error_details = f"struct(grade_id record_id, column_name, map({map_entries})[column_name] bad_value, line)"
    return extend(bands, column_name=_ERROR_FIELD).selectExpr(
        *POSITION_KEY,
        "if(fault IS NULL, bigint(id), NULL) AS grade_id",
        "grade_code",
        "grade_label",
        "if(fault IS NULL, int(round(low)), NULL) AS min_pct",
        "if(fault IS NULL, int(round(high)), NULL) AS max_pct",
        "if(fault IS NULL, CAST(points AS DECIMAL(3,1)), NULL) AS gpa",
        "fault",
        f"if(fault IS NULL, NULL, {error_details}) AS blame",
    )


def get_first_errors(bands: DataFrame) -> DataFrame:
    """Return the first invalid line of each file, if any. One invalid line rejects the whole file."""
    invalid_lines = bands.filter("fault IS NOT NULL").selectExpr(
        *POSITION_KEY, "fault", "blame"
    )
    return first_per_key(invalid_lines, ["file_id"], ["line_no"])


def _filter_valid_files(bands: DataFrame) -> DataFrame:
    rejected_files = bands.filter("fault IS NOT NULL").select("file_id").distinct()
    return lookup_join(bands.drop("blame"), rejected_files, ["file_id"], "left_anti")


def build_grading_scales(bands: DataFrame) -> DataFrame:
    """Build one grading scale per valid file, keeping the first band for each grade id."""
    return first_per_key(
        _filter_valid_files(bands), ["file_id", "grade_id"], ["line_no"]
    )


def classify_band_outcomes(bands: DataFrame, stored_bands: DataFrame) -> DataFrame:
    """Label bands from valid files: 'inserted' for the first occurrence of a new id, else 'existing'."""
    grouped = (
        KeyGroups.of(_filter_valid_files(bands), "grade_id")
        .with_lookup(stored_bands.selectExpr("grade_id", "true AS is_stored"))
        .with_totals(earliest="min(struct(file_id, line_no))")
    )
    is_new = "is_stored IS NULL AND struct(file_id, line_no) = earliest"
    return extend(grouped.rows(), outcome=f"if({is_new}, 'inserted', 'existing')")
