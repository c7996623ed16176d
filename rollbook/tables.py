"""Schemas, keys and constraints of the tables that the jobs read and write."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    ``unique_name`` is a case- and accent-insensitive unique constraint: a name column followed
    by the columns that scope it. ``parents`` maps each foreign key to the table it references.
    ``entity`` is the entity type recorded for this table's rows in the audit log.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    entity: str | None = None
    unique_name: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({c} AS {data_type}) AS {c}"
                for c, data_type in self.columns.items()
            )
        )


# Maximum string lengths in code points, and valid ranges for scores and grade points.
PERSON_NAME_WIDTH = 50
EMAIL_WIDTH = 100
DEPARTMENT_WIDTH = 100
SUBJECT_WIDTH = 100
GRADE_CODE_WIDTH = 10
GRADE_LABEL_WIDTH = 50
MIN_SCORE, MAX_SCORE = 0, 100
MIN_POINTS, MAX_POINTS = 0, 4

IS_VALID_SCORE = f"score BETWEEN {MIN_SCORE} AND {MAX_SCORE}"

# Column headers of roster files and grade files.
SLOTS = (1, 2, 3, 4, 5)
STUDENT_FIELDS = (
    "student_id",
    "first_name",
    "last_name",
    "email",
    "department",
    "joining_date",
)
SUBJECT_FIELDS = tuple(f"subject{slot}" for slot in SLOTS)
MARK_FIELDS = tuple(f"subject{slot}_marks" for slot in SLOTS)
FALLBACK_MARK_FIELDS = tuple(f"subject{slot}_mark" for slot in SLOTS)
ROSTER_FIELDS = STUDENT_FIELDS + SUBJECT_FIELDS + MARK_FIELDS + FALLBACK_MARK_FIELDS
GRADE_FIELDS = (
    "grade_id",
    "grade_code",
    "grade_label",
    "percentage_range",
    "gpa_equivalent",
)

# The source file and line of an input row. Rows are loaded in this order.
POSITION_KEY = ("file_id", "line_no")
_POSITION_COLUMNS = dict.fromkeys(POSITION_KEY, "BIGINT")

ROSTER = Table(
    "roster",
    {
        **_POSITION_COLUMNS,
        "exported_at": "TIMESTAMP_NTZ",
        **dict.fromkeys(ROSTER_FIELDS, "STRING"),
    },
    key=POSITION_KEY,
)
ROSTER_LINES = Table(
    "roster_lines", {**_POSITION_COLUMNS, "line": "STRING"}, key=POSITION_KEY
)
GRADE_LINES = Table("grade_lines", ROSTER_LINES.columns, key=POSITION_KEY)

DEPARTMENTS = Table(
    "departments",
    {"department_id": "BIGINT", "department_name": "STRING"},
    key=("department_id",),
    entity="department",
    unique_name=("department_name",),
    widths={"department_name": DEPARTMENT_WIDTH},
)
STUDENTS = Table(
    "students",
    {
        "student_id": "BIGINT",
        "first_name": "STRING",
        "last_name": "STRING",
        "email": "STRING",
        "department_id": "BIGINT",
        "joining_date": "DATE",
    },
    key=("student_id",),
    entity="student",
    parents={"department_id": DEPARTMENTS},
    widths={
        "first_name": PERSON_NAME_WIDTH,
        "last_name": PERSON_NAME_WIDTH,
        "email": EMAIL_WIDTH,
    },
)
SUBJECTS = Table(
    "subjects",
    {
        "subject_id": "BIGINT",
        "subject_name": "STRING",
        "department_id": "BIGINT",
        "created_at": "TIMESTAMP_NTZ",
    },
    key=("subject_id",),
    entity="subject",
    unique_name=("subject_name", "department_id"),
    parents={"department_id": DEPARTMENTS},
    widths={"subject_name": SUBJECT_WIDTH},
)
MARKS = Table(
    "marks",
    {"student_id": "BIGINT", "subject_id": "BIGINT", "score": "INT"},
    key=("student_id", "subject_id"),
    entity="mark",
    parents={"student_id": STUDENTS, "subject_id": SUBJECTS},
    ranges={"score": (MIN_SCORE, MAX_SCORE)},
)
GRADE_BANDS = Table(
    "grade_bands",
    {
        "grade_id": "BIGINT",
        "grade_code": "STRING",
        "grade_label": "STRING",
        "min_pct": "INT",
        "max_pct": "INT",
        "gpa": "DECIMAL(3,1)",
    },
    key=("grade_id",),
    entity="grade",
    widths={"grade_code": GRADE_CODE_WIDTH, "grade_label": GRADE_LABEL_WIDTH},
)
STUDENT_ACADEMICS = Table(
    "student_academics",
    {
        "student_academics_id": "BIGINT",
        "student_academics_first_name": "STRING",
        "student_academics_last_name": "STRING",
        "student_academics_email": "STRING",
        "student_academics_department": "STRING",
        "student_academics_joining_date": "DATE",
        "student_academics_gpa": "DECIMAL(3,2)",
    },
    key=("student_academics_id",),
    entity="student",
    widths={
        "student_academics_first_name": PERSON_NAME_WIDTH,
        "student_academics_last_name": PERSON_NAME_WIDTH,
        "student_academics_email": EMAIL_WIDTH,
        "student_academics_department": DEPARTMENT_WIDTH,
    },
)

NORMALISED_TABLES = (DEPARTMENTS, STUDENTS, SUBJECTS, MARKS, GRADE_BANDS)
STORED_TABLES = (*NORMALISED_TABLES, STUDENT_ACADEMICS)

AUDIT_TRAIL = Table(
    "audit_trail",
    {
        "run_id": "STRING",
        "seq": "BIGINT",
        "event_ts": "TIMESTAMP_NTZ",
        "stage": "STRING",
        "entity": "STRING",
        "record_key": "STRING",
        "outcome": "STRING",
        "reason": "STRING",
        "payload": "STRING",
        "run_date": "DATE",
    },
    key=("run_id", "seq"),
)
