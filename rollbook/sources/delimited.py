"""Read and write comma-separated text in which each file has its own header.

Spark's CSV reader applies one header to all files and doesn't expose source line numbers, so
files are read as numbered lines and each line is joined to its file's layout.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.functions.text import (
    is_blank,
    comma_join,
    matches,
    quote_literal,
    trim_to_null,
)
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.skew import lookup_join
from rollbook.scratch import materialize

_IS_BLANK = is_blank("line")
_QUOTED_FIELD_PATTERN = r'[\s\x{FEFF}]*"((?:[^"]++|"")*+)"\s*'


def _array_literal(names: Sequence[str]) -> str:
    return f"array({comma_join(map(quote_literal, names))})"


@dataclass(frozen=True)
class DelimitedFormat:
    """The required and optional header columns of a file format.

    Quotes are literal characters unless ``quoting`` is set, which allows quoted fields with commas.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    quoting: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        return self.required + self.optional

    def _split(self, line: str) -> str:
        if not self.quoting:
            return f"split({line}, ',')"
        cell_pattern = quote_literal(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)")
        unescaped = f"""replace(regexp_extract(cell, {quote_literal(_QUOTED_FIELD_PATTERN)}), '""', '"')"""
        unquoted = f"if({matches('cell', _QUOTED_FIELD_PATTERN)}, {unescaped}, cell)"
        return f"transform(regexp_extract_all(',' || {line}, {cell_pattern}), cell -> {unquoted})"

    def _judge(self, headers: DataFrame) -> DataFrame:
        """Validate each ``header``, adding its column ``names`` and any error as ``fault``."""
        names = (
            f"transform({self._split('header.line')}, name -> {trim_to_null('name')})"
        )
        header_error = f"""CASE
            WHEN header IS NULL THEN 'empty'
            WHEN array_compact(names) != array_distinct(array_compact(names)) THEN 'repeated_column'
            WHEN size(array_except({_array_literal(self.required)}, names)) > 0 THEN 'missing_column' END"""
        return extend(extend(headers, names=names), fault=header_error)

    def layouts(self, lines: DataFrame) -> DataFrame:
        """Return each file's ``header_line``, header error (``fault``) and field positions (``places``).

        The header is the first non-blank line. An invalid header is returned as ``faulty_header``,
        with the alphabetically first duplicate (or else missing) column name as ``faulty_name``.
        """
        header = f"min(if({_IS_BLANK}, NULL, struct(line_no, line)))"
        positions = f"transform({_array_literal(self.fields)}, name -> int(array_position(names, name)) - 1)"
        duplicates = (
            "filter(names, (name, place) -> array_position(names, name) <= place)"
        )
        missing = f"array_except({_array_literal(self.required)}, names)"
        return materialize(
            self._judge(aggregate_by(lines, ["file_id"], header=header)).selectExpr(
                "file_id",
                "header.line_no AS header_line",
                "fault",
                f"coalesce(array_min({duplicates}), array_min({missing})) AS faulty_name",
                f"if(fault IS NULL, NULL, {trim_to_null('header.line')}) AS faulty_header",
                f"{positions} AS places",
            )
        )

    def raw_rows(
        self, lines: DataFrame, layouts: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Parse the data lines of files with a valid header. Missing fields are null."""
        data_lines = lookup_join(
            lines, layouts.filter("fault IS NULL"), ["file_id"], "inner"
        )
        data_lines = data_lines.filter(f"line_no > header_line AND NOT {_IS_BLANK}")
        fields = (
            f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(self.fields)
        )
        split_df = extend(data_lines, cells=self._split("line"))
        return split_df.selectExpr("file_id", "line_no", *fields, *extra_columns)

    def rows(
        self, lines: DataFrame, layouts: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Parse like :meth:`raw_rows`, then trim the fields and convert empty ones to null."""
        fields = (
            f"{trim_to_null(name)} AS {name}" for name in (*self.fields, *extra_columns)
        )
        return self.raw_rows(lines, layouts, *extra_columns).selectExpr(
            "file_id", "line_no", *fields
        )

    def check(self, lines: DataFrame) -> DataFrame:
        """Return each file's status and its counts of unknown columns and blank, short and long lines.

        Lines are aggregated by file and field count in one pass; only those aggregates are compared
        with the header.
        """
        width_counts = aggregate_by(
            extend(lines, width=f"if({_IS_BLANK}, NULL, size({self._split('line')}))"),
            ["file_id", "width"],
            lines="count(*)",
            earliest="min(if(width IS NULL, NULL, struct(line_no, line, width)))",
        )
        file_stats = aggregate_by(
            extend(width_counts, top="min(earliest) OVER (PARTITION BY file_id)"),
            ["file_id"],
            header="min(top)",
            data_lines="greatest(sum(if(width IS NULL, 0, lines)) - 1, 0)",
            blank_lines="sum(if(width IS NULL, lines, 0))",
            short_lines="sum(if(width < top.width, lines, 0))",
            long_lines="sum(if(width > top.width, lines, 0))",
        )
        unknown_names = f"filter(names, name -> array_contains({_array_literal(self.fields)}, name) IS NOT TRUE)"
        return self._judge(file_stats).selectExpr(
            "file_id",
            "coalesce(fault, if(data_lines = 0, 'no_rows', 'ok')) AS status",
            "coalesce(header.width, 0) AS header_fields",
            f"coalesce(array_size({unknown_names}), 0) AS unknown_fields",
            "data_lines",
            "blank_lines",
            "short_lines",
            "long_lines",
        )


def needs_quoting(columns: Sequence[str]) -> str:
    """Return a SQL predicate for rows with a comma or line break, which can't be written unquoted."""
    return f"(concat_ws('', {comma_join(columns)}) RLIKE r'[,\\r\\n]')"


def write_delimited(df: DataFrame, location: str, partition_column: str) -> None:
    """Write unquoted, untrimmed CSV with a header, partitioned by ``partition_column``."""
    df.write.partitionBy(partition_column).csv(
        location,
        header=True,
        quote="",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
