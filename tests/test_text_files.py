from dataclasses import replace
from decimal import Decimal

import pytest

from rollbook.jobs.read import REJECTED_HEADERS, read_grades, read_rosters
from rollbook.sources import text_files
from rollbook.sources.delimited import DelimitedFormat
from rollbook.sources.text_files import (
    read_text_files,
    require_inputs,
    write_text_files,
)
from tests.compare import rows
from tests.samples import GRADE_HEADER, ROSTER_HEADER, make_lines_df

FORMAT = DelimitedFormat(required=("a", "b"), optional=("c",))


def read(file_format, lines_df):
    return rows(file_format.rows(lines_df, file_format.layouts(lines_df)))


def test_line_numbers_are_contiguous_across_input_splits(
    spark, tmp_path, configured, both_routes
):
    long_file_lines = [f"line {n} é\r" if n % 7 else "" for n in range(300)]
    (tmp_path / "b long.txt").write_bytes("\n".join(long_file_lines).encode())
    (tmp_path / "a.txt").write_bytes(b"one\rline\n")
    with configured({"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df, paths_df, *_ = read_text_files(spark, str(tmp_path))
    assert rows(lines_df) == [
        (1, 1, "one\rline"),
        *((2, n, line) for n, line in enumerate(long_file_lines, 1)),
    ]
    assert rows(paths_df)[0][1].endswith("/a.txt")


def test_lines_round_trip_through_multiple_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "_LINES_PER_PART", 10)
    lines_df = make_lines_df(spark, "\n".join(map(str, range(60))), "\n x\r\n", "")
    write_text_files(lines_df, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*/file_id=1/part*"))) > 1
    assert rows(read_text_files(spark, str(tmp_path / "out")).lines) == rows(lines_df)


def test_require_inputs_raises_on_missing_or_empty_file(spark, tmp_path):
    (tmp_path / "empty.txt").touch()
    for name in ("empty.txt", "absent.txt"):
        with pytest.raises(FileNotFoundError, match=name):
            require_inputs(spark, str(tmp_path / name))


def test_each_file_is_parsed_with_its_own_header(spark):
    lines_df = make_lines_df(
        spark,
        "a,b,c\n1,2,3,surplus\n \n4\n,",
        '\u3000\n\ufeffb ,x,,\ta,\r\n"p, q",, 5\r',
        "a,b,a\n1,2,3",
        "a,B\n1,2",
    )
    assert read(FORMAT, lines_df) == [
        (1, 2, "1", "2", "3"),
        (1, 4, "4", None, None),
        (1, 5, None, None, None),
        (2, 3, "5", '"p', None),
    ]


def test_quoted_fields_are_parsed_when_quoting_is_enabled(spark):
    lines_df = make_lines_df(
        spark, '\ufeff"a",b,c\n"p, ""q""", 5" disk ,"z"\r\n,"open,x'
    )
    assert read(replace(FORMAT, quoting=True), lines_df) == [
        (1, 2, 'p, "q"', '5" disk', "z"),
        (1, 3, None, '"open', "x"),
    ]


def test_layout_check_reports_status_per_file(spark):
    lines_df = make_lines_df(
        spark, "\na,b,,x\n1\n1,2,3,4\n1,2,3,4,5\n ", "a,b", "b,b\n1,2", "a\n1", " \n"
    )
    assert rows(FORMAT.check(lines_df)) == [
        (1, "ok", 4, 2, 3, 2, 1, 1),
        (2, "no_rows", 2, 0, 0, 0, 0, 0),
        (3, "repeated_column", 2, 0, 1, 0, 0, 0),
        (4, "missing_column", 1, 0, 1, 0, 0, 0),
        (5, "empty", 0, 0, 0, 2, 0, 0),
    ]


def test_read_rosters_uses_fallback_mark_column_and_reports_invalid_headers(
    spark, journal
):
    valid_content = f"subject1_marks,subject1_mark,{ROSTER_HEADER}\n ,60,1\n50,60,2"
    roster_df = read_rosters(
        make_lines_df(spark, valid_content, "student_id\n3"), journal
    )
    assert rows(roster_df, "student_id", "subject1_marks") == [("1", "60"), ("2", "50")]
    assert rows(journal.read(REJECTED_HEADERS)) == [("roster", 2, "missing_column", 1)]


def test_grade_lines_are_validated_before_rounding(spark, journal):
    valid_cases = {
        "01x, A, a, -5, 3.25 points": (1, 0, 5, Decimal("3.3")),
        "2, , , 10-20-30, .95": (2, 10, 20, Decimal("1.0")),
        "-3, A, a, 2.5 - 1e2, 1.15": (-3, 3, 100, Decimal("1.2")),
    }
    invalid_cases = {
        "4, A, a, 50, 1": "range",
        "5, A, a, 60-40, 9": "range",
        "6, A, a, 0-100.2, 1": "range",
        "7, A": "range",
        "8, A, a, 0-1, 4.04": "gpa",
        "9, A, a, 0-1, 1e999": "gpa",
        "4000000000, A, a, 0-1, 1": "id",
        "10, PROVISIONAL, a, 0-1, 1": "too_long",
    }
    bands = rows(
        read_grades(
            make_lines_df(
                spark, "\n".join([GRADE_HEADER, *valid_cases, *invalid_cases])
            ),
            journal,
        )
    )
    assert [(band[2], *band[5:]) for band in bands] == [
        *((*values, None) for values in valid_cases.values()),
        *((None, None, None, None, reason) for reason in invalid_cases.values()),
    ]
