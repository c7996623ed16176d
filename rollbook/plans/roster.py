"""Parse and validate roster rows."""

from collections.abc import Sequence
from itertools import batched, combinations

from pyspark.sql import DataFrame

from rollbook import tables
from rollbook.functions.dates import parse_iso_date, parse_date
from rollbook.functions.numbers import (
    is_decimal,
    extract_leading_digits,
    parse_leading_integer,
)
from rollbook.functions.text import (
    EMAIL_PATTERN,
    NAME_PATTERN,
    fits_width,
    comma_join,
    matches,
    normalise_name,
    quote_literal,
    trim_to_null,
    trim_column_to_null,
)
from rollbook.operators.frames import extend, break_codegen_stage
from rollbook.operators.groups import KeyGroups
from rollbook.operators.rules import Rules
from rollbook.operators.skew import repartition_if_small
from rollbook.operators.slots import unpivot_slots
from rollbook.sources.delimited import DelimitedFormat
from rollbook.tables import (
    POSITION_KEY,
    ROSTER,
    ROSTER_FIELDS,
    SLOTS,
    STUDENT_FIELDS,
    Table,
)

ROSTER_FORMAT = DelimitedFormat(
    required=STUDENT_FIELDS,
    optional=tables.SUBJECT_FIELDS + tables.MARK_FIELDS + tables.FALLBACK_MARK_FIELDS,
)

# File ids can be reused across deliveries, so the key includes a hash of the row's content.
ROSTER_QUARANTINE = Table(
    "roster_quarantine",
    {**ROSTER.columns, "failed": "STRING", "content_hash": "BIGINT"},
    key=(*POSITION_KEY, "content_hash"),
)

# A slot's mark can arrive under either of two column names; use the first non-null value.
_MARK_TEMPLATE = "coalesce(subject{0}_marks, subject{0}_mark)"

# Fast path: marks that exactly match a valid score skip regex parsing.
_VALID_SCORE_LITERALS = comma_join(
    f"'{score}'" for score in range(tables.MIN_SCORE, tables.MAX_SCORE + 1)
)

# Trim fields in batches to keep each generated method small enough for the JVM to compile.
_TRIMS_PER_METHOD = 10


def _and_conditions(*conditions: str) -> str:
    return " AND ".join(f"({condition})" for condition in conditions)


_FILE_RULES = Rules(duplicate_id="copies <= 1")
_ROW_RULES = Rules(
    department="department IS NOT NULL",
    identity="id_digits IS NOT NULL AND student_id IS DISTINCT FROM 0 AND joining_date IS NOT NULL",
    name=_and_conditions(
        matches("first_name", NAME_PATTERN), matches("last_name", NAME_PATTERN)
    ),
    email=matches("email", EMAIL_PATTERN),
    too_long=_and_conditions(
        "id_digits IS NULL OR student_id IS NOT NULL",
        *(
            fits_width(column, width)
            for column, width in tables.STUDENTS.widths.items()
        ),
    ),
    mark_range=_and_conditions(
        *(f"subject{n} IS NULL OR score{n} IS NOT NULL" for n in SLOTS)
    ),
    subject=_and_conditions(
        *(fits_width(f"subject{n}", tables.SUBJECT_WIDTH) for n in SLOTS),
        *(
            f"(subject_key{m} = subject_key{n}) IS NOT TRUE"
            for m, n in combinations(SLOTS, 2)
        ),
    ),
)
ROSTER_RULES = _FILE_RULES + _ROW_RULES

# Mark rules apply only to rows that would insert a student; the other rules apply to every row.
MARK_RULES = ("mark_range", "subject")
STUDENT_RULES = tuple(name for name in ROSTER_RULES.names if name not in MARK_RULES)


def _first_matching_field_expr(conditions: dict[str, str]) -> str:
    cases = (
        f"WHEN {condition} THEN '{field}'" for field, condition in conditions.items()
    )
    return f"CASE {' '.join(cases)} END"


def error_field_expr(rule: str) -> str:
    """Build a SQL expression naming the first field of a validated row that fails ``rule``."""

    def invalid_subject_expr(slot: int) -> str:
        duplicate_checks = (
            f"subject_key{slot} = subject_key{earlier}" for earlier in range(1, slot)
        )
        return " OR ".join(
            [f"length(subject{slot}) > {tables.SUBJECT_WIDTH}", *duplicate_checks]
        )

    mark_checks = {
        f"subject{n}_marks": f"subject{n} IS NOT NULL AND score{n} IS NULL"
        for n in SLOTS
    }
    return f"""CASE {rule}
        WHEN 'duplicate_id' THEN 'student_id'
        WHEN 'department' THEN 'department'
        WHEN 'identity' THEN if(id_digits IS NULL OR student_id = 0, 'student_id', 'joining_date')
        WHEN 'name' THEN if({matches("first_name", NAME_PATTERN)}, 'last_name', 'first_name')
        WHEN 'email' THEN 'email'
        WHEN 'mark_range' THEN {_first_matching_field_expr(mark_checks)}
        WHEN 'subject' THEN {_first_matching_field_expr({f"subject{n}": invalid_subject_expr(n) for n in SLOTS})} END"""


def parse_roster_lines(
    file_format: DelimitedFormat, lines: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Parse lines into roster rows. ``exported_at`` is null, as text files have no export time."""
    return extend(
        file_format.raw_rows(lines, layouts), exported_at="CAST(NULL AS TIMESTAMP_NTZ)"
    )


def _candidate_dates_expr(column: str, date_formats: Sequence[str]) -> str:
    parsed_dates = comma_join(
        parse_date(column, date_format) for date_format in date_formats
    )
    return f"CAST(array({parsed_dates}) AS ARRAY<DATE>)"


def _joining_date_expr(date_formats: Sequence[str]) -> str:
    """Parse the date as yyyy-MM-dd, falling back to ``date_formats`` if all matching ones agree."""
    iso_date = parse_iso_date("joining_date")
    candidates = _candidate_dates_expr("joining_date", date_formats)
    fallback_date = f"if(array_min({candidates}) = array_max({candidates}), array_min({candidates}), NULL)"
    return f"coalesce({iso_date}, {fallback_date})" if date_formats else iso_date


def valid_department_expr(column: str) -> str:
    """Build a SQL expression that nulls an already trimmed department name if it is too long."""
    return f"if({fits_width(column, tables.DEPARTMENT_WIDTH)}, {column}, NULL)"


def _valid_score_expr(column: str) -> str:
    return f"if({column} BETWEEN {tables.MIN_SCORE} AND {tables.MAX_SCORE}, {column}, NULL)"


def coalesce_mark_columns(roster: DataFrame) -> DataFrame:
    """Coalesce each slot's two mark columns into ``subjectN_marks``. Expects trimmed fields."""
    mark_exprs = (f"{_MARK_TEMPLATE.format(n)} AS subject{n}_marks" for n in SLOTS)
    return roster.selectExpr(
        *POSITION_KEY, *STUDENT_FIELDS, *tables.SUBJECT_FIELDS, *mark_exprs
    )


def _unpivot_all_slots(roster: DataFrame) -> DataFrame:
    trim_exprs = (
        f"{trim_to_null(field)} AS {field}" for field in ROSTER_FORMAT.optional
    )
    trimmed = repartition_if_small(roster, POSITION_KEY).selectExpr(
        *POSITION_KEY, *trim_exprs
    )
    return unpivot_slots(
        trimmed, POSITION_KEY, SLOTS, subject="subject{}", mark=_MARK_TEMPLATE
    )


def extract_usable_marks(roster: DataFrame) -> DataFrame:
    """Return one row per slot with a subject and numeric mark; ``score`` is null if out of range."""
    usable_slots = _unpivot_all_slots(roster).filter(
        f"subject IS NOT NULL AND {is_decimal('mark')}"
    )
    parsed = extend(usable_slots, number=parse_leading_integer("mark"))
    return parsed.selectExpr(
        *usable_slots.columns, f"{_valid_score_expr('number')} AS score"
    )


def find_ignored_slots(roster: DataFrame) -> DataFrame:
    """Return the non-empty slots that are unusable, each with a ``reason``."""
    reason_expr = f"""CASE WHEN subject IS NULL THEN 'no_subject' WHEN mark IS NULL THEN 'no_mark'
                      WHEN NOT {is_decimal("mark")} THEN 'not_a_number' END"""
    non_empty_slots = _unpivot_all_slots(roster).filter(
        "subject IS NOT NULL OR mark IS NOT NULL"
    )
    return extend(non_empty_slots, reason=reason_expr).filter("reason IS NOT NULL")


def with_student_key(roster: DataFrame) -> DataFrame:
    """Return each row's position, typed ``student_id`` and source fields in a ``raw`` struct.

    ``student_key`` groups all rows that can affect each other. Rows without a usable id get
    synthetic keys, so that placeholder and blank ids don't skew a single partition.
    """
    df = roster.selectExpr(
        *POSITION_KEY,
        "exported_at",
        f"struct({comma_join(ROSTER_FIELDS)}) AS raw",
        f"{trim_column_to_null('student_id')} AS id_text",
    )
    df = extend(df, id_digits=extract_leading_digits("id_text"))
    df = extend(df, student_id="bigint(try_cast(id_digits AS INT))")
    synthetic_key = "xxhash64(file_id, id_text, if(id_text IS NULL, line_no, NULL))"
    return extend(df, student_key=f"coalesce(student_id, {synthetic_key})")


def validate_fields(
    keyed_roster: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add the trimmed and typed fields, plus a flag for each row-level validation rule.

    ``subjectN`` is null unless slot N is usable.
    """
    df = keyed_roster
    for fields in batched(ROSTER_FIELDS[1:], _TRIMS_PER_METHOD):
        df = break_codegen_stage(
            extend(df, **{f: trim_column_to_null(f"raw.{f}") for f in fields})
        )
    df = extend(df, **{f"mark{n}": _MARK_TEMPLATE.format(n) for n in SLOTS})
    df = extend(
        df, **{f"plain{n}": f"mark{n} IN ({_VALID_SCORE_LITERALS})" for n in SLOTS}
    )
    df = df.selectExpr(
        *keyed_roster.columns,
        "first_name",
        "last_name",
        "email",
        f"{valid_department_expr('department')} AS department",
        f"{_joining_date_expr(date_formats)} AS joining_date",
        *(
            f"if(plain{n} OR {is_decimal(f'mark{n}')}, subject{n}, NULL) subject{n}"
            for n in SLOTS
        ),
        *(
            f"if(plain{n}, int(mark{n}), {parse_leading_integer(f'mark{n}')}) number{n}"
            for n in SLOTS
        ),
    )
    df = extend(
        break_codegen_stage(df),
        **{f"subject_key{n}": normalise_name(f"subject{n}") for n in SLOTS},
        **{f"score{n}": _valid_score_expr(f"number{n}") for n in SLOTS},
        department_key=normalise_name("department"),
    )
    return break_codegen_stage(_ROW_RULES.check(df))


def flag_duplicates(student_groups: KeyGroups) -> KeyGroups:
    """Flag rows whose ``id_text`` is duplicated within their file."""
    with_counts = student_groups.with_totals(
        "file_id", "id_text", copies="count(id_text)"
    )
    return with_counts.transform(_FILE_RULES.check)


def validate_and_group_by_student(
    roster: DataFrame, date_formats: Sequence[str] = ()
) -> KeyGroups:
    """Return all rows with typed fields and validation flags, grouped by ``student_key``.

    Fields are validated before the shuffle so that only the columns in use are shuffled.
    """
    validated = validate_fields(
        with_student_key(repartition_if_small(roster, POSITION_KEY)), date_formats
    )
    return flag_duplicates(KeyGroups.of(validated, "student_key"))


def list_failed_rules(roster: DataFrame) -> DataFrame:
    """Return each row's typed id and the names of all the rules it fails."""
    validated = validate_and_group_by_student(roster).rows()
    return validated.selectExpr(
        *POSITION_KEY, "student_id", f"{ROSTER_RULES.all_broken()} AS failed"
    )


def recover_dates(roster: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Return rows without a valid yyyy-MM-dd date, parsed with the first matching fallback format.

    A date is ``ambiguous`` if another format parses it to a different date. A row is ``recovered``
    if it would pass every rule when loaded with these formats.
    """
    df = validate_and_group_by_student(roster, date_formats).rows()
    df = extend(df, date_text=trim_to_null("raw.joining_date"))
    df = df.filter(f"{parse_iso_date('date_text')} IS NULL")
    df = extend(df, days=_candidate_dates_expr("date_text", date_formats))
    formats_array = (
        f"CAST(array({comma_join(map(quote_literal, date_formats))}) AS ARRAY<STRING>)"
    )
    return extend(df, day="get(array_compact(days), 0)").selectExpr(
        *POSITION_KEY,
        "date_text",
        f"get({formats_array}, int(array_position(days, day)) - 1) AS date_format",
        "day AS joining_date",
        "array_min(days) IS DISTINCT FROM array_max(days) AS ambiguous",
        f"{ROSTER_RULES.none_broken()} AS recovered",
    )


def unpivot_mark_slots(validated: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the usable slots of validated rows into slot, subject, subject_key and score."""
    column_templates = {
        "subject": "subject{}",
        "subject_key": "subject_key{}",
        "score": "score{}",
    }
    return unpivot_slots(validated, id_columns, SLOTS, **column_templates).filter(
        "subject IS NOT NULL"
    )


def to_quarantine_rows(rejected: DataFrame) -> DataFrame:
    """Convert rows with ``raw`` and ``failed`` to the quarantine schema, keeping source values."""
    return rejected.selectExpr(
        *POSITION_KEY,
        "exported_at",
        "raw.*",
        "failed",
        "xxhash64(to_json(raw)) AS content_hash",
    )
