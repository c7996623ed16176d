"""Profiling and data quality reports that run on delivered rosters without loading them."""

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join, to_lower_case, trim_to_null
from rollbook.operators.frames import extend, create_local_df, aggregate_by
from rollbook.operators.frequent import find_frequent_values
from rollbook.operators.groups import KeyGroups
from rollbook.operators.ordering import first_per_key, last_per_key
from rollbook.operators.similarity import edit_distance_join
from rollbook.operators.skew import repartition_if_small
from rollbook.plans.normalise import (
    DEPARTMENT_DIMENSION,
    extract_department_names,
    resolve_roster_departments,
)
from rollbook.plans.roster import (
    ROSTER_RULES,
    validate_and_group_by_student,
    with_student_key,
)
from rollbook.scratch import materialize
from rollbook.tables import POSITION_KEY, ROSTER_FIELDS

KEY_FIELDS = ("student_id", "email", "department", "joining_date")

# 2**15 registers give distinct counts with a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def _unpivot_expr(columns: tuple[str, ...], value_col: str) -> str:
    entries = comma_join(f"'{column}', {column}" for column in columns)
    return f"explode(map({entries})) AS (column_name, {value_col})"


def profile_columns(
    roster_df: DataFrame, columns: tuple[str, ...] = ROSTER_FIELDS
) -> DataFrame:
    """Profile each string column's null, blank, filled and padded counts.

    Also reports the distinct count, maximum length and mode of the trimmed values.
    """
    unpivoted_df = repartition_if_small(roster_df, POSITION_KEY).selectExpr(
        _unpivot_expr(columns, "raw")
    )
    value_counts_df = aggregate_by(
        extend(unpivoted_df, value=trim_to_null("raw")),
        ["column_name", "value"],
        cells="count(*)",
        texts="count(raw)",
        filled="count(value)",
        padded="count_if(value != raw)",
    )
    zero_count_rows = [(column, None, 0, 0, 0, 0) for column in columns]
    return aggregate_by(
        value_counts_df.union(
            create_local_df(
                roster_df.sparkSession, zero_count_rows, value_counts_df.schema.toDDL()
            )
        ),
        ["column_name"],
        null_count="sum(cells - texts)",
        blank_count="sum(texts - filled)",
        filled_count="sum(filled)",
        padded_count="sum(padded)",
        distinct_count="count(value)",
        max_length="max(length(value))",
        top_value="min(struct(-filled, value)).value",
        top_count="max(filled)",
    )


def quality_by_department(roster_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Return the failed rows, failed files, total rows and failure rate per department and rule."""
    file_counts_df = aggregate_by(
        validate_and_group_by_student(roster_df).rows(),
        ["department_key", "file_id"],
        all_rows="count(*)",
        **{
            name: f"count_if({ROSTER_RULES.broken(name)})"
            for name in ROSTER_RULES.names
        },
    )
    totals_df = aggregate_by(
        file_counts_df,
        ["department_key"],
        total_rows="sum(all_rows)",
        **{
            name: f"struct(sum({name}) AS rows, count_if({name} > 0) AS files)"
            for name in ROSTER_RULES.names
        },
    )
    return (
        DEPARTMENT_DIMENSION.with_ids(
            totals_df, resolve_roster_departments(roster_df, departments_df)
        )
        .selectExpr(
            "department_id", "total_rows", _unpivot_expr(ROSTER_RULES.names, "failed")
        )
        .filter("failed.rows > 0")
        .selectExpr(
            "department_id",
            "column_name AS rule_name",
            "failed.rows AS failed_rows",
            "total_rows",
            "failed.files AS failed_files",
            "failed.rows / total_rows AS failure_rate",
        )
    )


def repeated_deliveries(roster_df: DataFrame) -> DataFrame:
    """Detect duplicate files by mapping each to the first file with the same rows, in any order.

    A file's fingerprint is its row count and three sums of 64-bit row hashes. Sums ignore order,
    count duplicates and support partial aggregation, so no file is sorted or moved into one task.
    """
    # xxhash64 skips nulls, so hash a null indicator after each field.
    hash_inputs = comma_join(f"{field}, {field} IS NULL" for field in ROSTER_FIELDS)
    checksums = comma_join(
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(20)))"
        for seed in range(3)
    )
    files_df = aggregate_by(
        roster_df, ["file_id"], row_count="count(*)", fingerprint=f"array({checksums})"
    )
    fingerprint_groups = KeyGroups.of(materialize(files_df), "fingerprint", "row_count")
    files_df = fingerprint_groups.with_totals(original_file_id="min(file_id)").rows()
    return files_df.selectExpr(
        "file_id",
        "row_count",
        "original_file_id",
        "file_id != original_file_id AS is_resent",
    )


def department_typos(
    roster_df: DataFrame, departments_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return new department names within ``max_edits`` of an existing one, with the closest match."""
    members_df = DEPARTMENT_DIMENSION.resolve(
        extract_department_names(roster_df), "department", POSITION_KEY, departments_df
    )
    new_names_df = members_df.filter("department_id IS NULL").selectExpr(
        "first_mention.spelling AS new_name", "mentions AS roster_rows"
    )
    matches_df = edit_distance_join(
        new_names_df,
        to_lower_case("new_name"),
        departments_df,
        to_lower_case("department_name"),
        max_edits,
    )
    return first_per_key(matches_df, ["new_name"], ["distance", "department_id"])


def department_history(roster_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Build each student's SCD Type 2 department history from the export times of valid rows."""
    order_by = ["exported_at"]

    def deduplicate_exports(df: DataFrame) -> DataFrame:
        dedup_keys = ["student_key", "exported_at"]
        valid_df = df.filter(ROSTER_RULES.none_broken())
        valid_df = valid_df.selectExpr(*dedup_keys, *POSITION_KEY, "department_key")
        return last_per_key(valid_df, dedup_keys, POSITION_KEY)

    history_df = (
        validate_and_group_by_student(roster_df)
        .transform(deduplicate_exports)
        .with_shifted("previous", "department_key", order_by, by=-1)
        .transform(lambda df: df.filter("department_key IS DISTINCT FROM previous"))
        .with_row_number("version", order_by)
        .with_shifted("valid_to", "exported_at", order_by, by=1)
        .rows()
    )
    return DEPARTMENT_DIMENSION.with_ids(
        history_df, resolve_roster_departments(roster_df, departments_df)
    ).selectExpr(
        "student_key AS student_id",
        "int(version) AS version",
        "department_id",
        "exported_at AS valid_from",
        "valid_to",
    )


def estimate_weekly_students(roster_df: DataFrame) -> DataFrame:
    """Return weekly row counts with approximate weekly and cumulative distinct student counts.

    The cumulative count merges one HyperLogLog sketch per week, so no ids are shuffled.
    """
    df = extend(
        with_student_key(roster_df), week_start="trunc(date(exported_at), 'week')"
    )
    sketch_expr = f"hll_sketch_agg(nullif(student_id, 0), {_DISTINCT_SKETCH_BITS})"
    return aggregate_by(
        df, ["week_start"], row_count="count(*)", ids=sketch_expr
    ).selectExpr(
        "week_start",
        "row_count",
        "hll_sketch_estimate(ids) AS week_students",
        "hll_sketch_estimate(hll_union_agg(ids) OVER (ORDER BY week_start)) AS students_so_far",
    )


def placeholders(
    roster_df: DataFrame,
    columns: tuple[str, ...] = KEY_FIELDS,
    min_support: float = 0.003,
) -> DataFrame:
    """Return the trimmed, lower-cased values with a frequency of roughly ``min_support`` or more."""
    return find_frequent_values(
        roster_df,
        {name: to_lower_case(trim_to_null(name)) for name in columns},
        min_support,
    )
