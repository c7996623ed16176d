"""Read, validate and profile incoming files before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.read import read_grades, read_rosters
from rollbook.plans import admission, deliveries, roster
from rollbook.sources.snapshot import Snapshot
from rollbook.tables import DEPARTMENTS, GRADE_LINES, ROSTER, ROSTER_LINES, STUDENTS

FALLBACK_DATE_FORMATS = ("MM/dd/yyyy", "dd/MM/yyyy", "yyyyMMdd")


def read_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read roster files of any layout into one table of trimmed fields; report invalid headers."""
    snapshot = Snapshot(spark, folder)
    return read_rosters(snapshot[ROSTER_LINES], snapshot.journal())


def read_grade_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse grade files into typed bands with any validation error; report invalid headers."""
    snapshot = Snapshot(spark, folder)
    return read_grades(snapshot[GRADE_LINES], snapshot.journal())


def roster_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each roster file's header errors, unknown columns, and blank, short and long lines."""
    return roster.ROSTER_FORMAT.check(Snapshot(spark, folder)[ROSTER_LINES])


def roster_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the roster's five subject slots into one row per usable mark."""
    return roster.extract_usable_marks(Snapshot(spark, folder)[ROSTER])


def ignored_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incomplete and non-numeric slots that a load silently skips."""
    return roster.find_ignored_slots(Snapshot(spark, folder)[ROSTER])


def roster_validate(spark: SparkSession, folder: str) -> DataFrame:
    """List the validation rules that each roster row fails."""
    return roster.list_failed_rules(Snapshot(spark, folder)[ROSTER])


def recover_joining_dates(
    spark: SparkSession,
    folder: str,
    date_formats: Sequence[str] = FALLBACK_DATE_FORMATS,
) -> DataFrame:
    """Parse joining dates with fallback formats, flagging ambiguous dates and recoverable rows."""
    return roster.recover_dates(Snapshot(spark, folder)[ROSTER], date_formats)


def roster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw roster column: missing values, padding, cardinality, max length and mode."""
    return deliveries.profile_columns(Snapshot(spark, folder)[ROSTER])


def roster_quality_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise validation failures by department and rule."""
    return deliveries.quality_by_department(
        *Snapshot(spark, folder).read_all(ROSTER, DEPARTMENTS)
    )


def quarantine_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rejected rows a later delivery corrects and which students are still missing."""
    return admission.follow_up(*Snapshot(spark, folder).read_all(ROSTER, STUDENTS))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Detect duplicate roster files by mapping each file to the first one with the same rows."""
    return deliveries.repeated_deliveries(Snapshot(spark, folder)[ROSTER])


def misspelt_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Find typos that a load would insert as new departments, with suggested corrections."""
    return deliveries.department_typos(
        *Snapshot(spark, folder).read_all(ROSTER, DEPARTMENTS)
    )


def student_department_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each student's department history with validity periods (SCD Type 2)."""
    return deliveries.department_history(
        *Snapshot(spark, folder).read_all(ROSTER, DEPARTMENTS)
    )


def approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct students per export week and cumulatively, alongside row counts."""
    return deliveries.estimate_weekly_students(Snapshot(spark, folder)[ROSTER])


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-frequency ids, emails, departments and dates in the roster."""
    return deliveries.placeholders(Snapshot(spark, folder)[ROSTER])
