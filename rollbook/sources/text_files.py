"""Read and write text files as DataFrames of numbered lines."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import is_blank
from rollbook.operators.frames import extend, create_local_df, aggregate_by
from rollbook.operators.ordering import number_rows
from rollbook.operators.skew import lookup_join, get_shuffle_partitions
from rollbook.scratch import materialize, materialise_with_metrics
from rollbook.sources.folders import Folder

_LINES_PER_PART = 100_000
_NUM_BUCKETS = 48


class TextFiles(NamedTuple):
    """The result of reading a set of text files.

    ``lines`` has file_id, line_no and line. ``paths`` maps each file_id to its path. ``openings``
    has a few lines from each file, including its first non-blank line. ``unread`` has the path of
    each skipped file, with a ``reason`` of 'empty' or 'hidden_name'.
    """

    lines: DataFrame
    paths: DataFrame
    openings: DataFrame
    unread: DataFrame


def require_inputs(spark: SparkSession, *locations: str) -> None:
    """Raise ``FileNotFoundError`` if any location is missing or is a zero-byte file."""
    for location in locations:
        source = Folder(spark, location)
        if not source.exists() or source.is_empty_file():
            raise FileNotFoundError(f"input is missing or empty: {location}")


def _find_skipped_files(source: Folder, files_read: int) -> Iterator[tuple[str, str]]:
    """Yield the empty and hidden files that Spark skips, excluding markers and checksum files."""
    if source.file_count() == files_read + source.exists("_SUCCESS"):
        return
    root = source.uri
    for path, size in source.files():
        if re.search("/[_.]", path.removeprefix(root)):
            if not re.search(r"/(_SUCCESS|\..*\.crc)$", path):
                yield path, "hidden_name"
        elif not size:
            yield path, "empty"


def read_text_files(spark: SparkSession, location: str) -> TextFiles:
    """Read a UTF-8 file or a directory tree of them, preserving line numbers.

    File IDs are assigned in path order, unless every file is in a ``file_id=N`` folder. Such a
    folder may hold one file in several parts. Large files are read in parallel splits; a line's
    number is its position within its split plus the line counts of the preceding splits.
    """
    text_df = spark.read.text(str(location), lineSep="\n", recursiveFileLookup=True)
    split_key = ["path", "start"]
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    first_line = f"min(struct({is_blank('line')} AS is_blank, place, line))"
    splits = aggregate_by(
        lines_df,
        split_key,
        first_place="min(place)",
        size="count(*)",
        opening=first_line,
    )
    id_from_path = (
        "try_cast(regexp_extract(path, '/file_id=(-?[0-9]+)/[^/]*$') AS BIGINT)"
    )
    splits = extend(
        extend(splits, file_id=id_from_path), file="coalesce(string(file_id), path)"
    )
    line_offset = (
        "sum(size) OVER (PARTITION BY file ORDER BY length(path), path, start) - size"
    )
    splits, has_ids, files_read = materialise_with_metrics(
        extend(splits, before=line_offset),
        "count(file_id) = count(*)",
        "count_if(start = 0)",
    )
    if not has_ids:
        file_ids = number_rows(
            splits.filter("before = 0").select("file", "path"), "file_id", ["path"]
        )
        splits = materialize(splits.drop("file_id").join(file_ids.drop("path"), "file"))
    line_exprs = "file_id", "before + place - first_place + 1 AS line_no", "line"
    skipped_files = _find_skipped_files(Folder(spark, location), files_read)
    return TextFiles(
        lookup_join(lines_df, splits, split_key, "inner").selectExpr(*line_exprs),
        splits.filter("before = 0").select("file_id", "path"),
        splits.select("*", "opening.*").selectExpr(*line_exprs),
        create_local_df(spark, skipped_files, "path STRING, reason STRING"),
    )


def write_text_files(lines: DataFrame, location: str) -> None:
    """Write numbered lines as one text file per ``file_id=N`` folder, splitting very long files.

    The folders are grouped into hash buckets (``shelf``), because Spark lists a large directory
    with one task per entry.
    """
    partition_columns = ["shelf", "file_id"]
    part_number = F.expr(f"line_no DIV {_LINES_PER_PART}")
    (
        extend(lines, shelf=f"pmod(hash(file_id), {_NUM_BUCKETS})")
        .repartitionByRange(
            get_shuffle_partitions(lines), *partition_columns, part_number
        )
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line")
        .write.partitionBy(*partition_columns)
        .text(location)
    )
