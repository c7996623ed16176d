"""End-to-end CLI tests on a small school dataset, from text files to the published report."""

import pytest

from rollbook import cli
from rollbook.sources import parquet_store
from rollbook.tables import (
    NORMALISED_TABLES,
    ROSTER_FIELDS,
    STUDENT_ACADEMICS,
    STUDENTS,
)
from tests.compare import rows
from tests.samples import (
    GRADE_HEADER,
    make_grade_band,
    make_roster_row,
    populate_store,
    make_roster_df,
)

# Nine-band scale mapping each score range to its grade points.
GPA_SCALE = {
    "91-100": 4,
    "81-90": 3.6,
    "71-80": 3.2,
    "61-70": 2.8,
    "51-60": 2.4,
    "41-50": 2,
    "33-40": 1.6,
    "21-32": 1.2,
    "0-20": 0,
}
# Five sample students: student_id -> (department, marks, manually calculated GPA).
SAMPLE_STUDENTS = {
    101: ("Art", (78, 70, 64, 54, 77), "2.88"),
    102: ("Law", (56, 43, 78, 45, 48), "2.32"),
    103: ("Music", (67, 56, 89, 97, 90), "3.28"),
    104: ("Law", (75, 56, 52, 53, 54), "2.56"),
    105: ("Art", (67, 54, 89, 45, 90), "2.88"),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, setting each named option to ``tmp_path / name``."""
    grade_lines = (
        f"{n}, G{n}, Grade {n}, {band}, {GPA_SCALE[band]}"
        for n, band in enumerate(GPA_SCALE, 1)
    )
    (tmp_path / "grades").write_text("\n".join([GRADE_HEADER, *grade_lines]))
    roster_lines = (
        f"{n},Ada,Quill,a@b.c,{department},2024-09-02,A,B,C,D,E,{','.join(map(str, marks))}"
        for n, (department, marks, _) in SAMPLE_STUDENTS.items()
    )
    (tmp_path / "rosters").write_text(
        "\n".join([",".join(ROSTER_FIELDS[:16]), *roster_lines])
    )

    def run_command(command, *options):
        return cli.main(
            [*command.split(), *(f"--{name}={tmp_path / name}" for name in options)]
        )

    return run_command


def test_install_export_reload_check_and_purge(
    spark, run, store, report, tmp_path, monkeypatch
):
    path_options = ("store", "report", "journal")
    assert run("install", "rosters", "grades", *path_options) == cli.OK
    gpas = [(row[0], str(row[-1])) for row in rows(report.read(STUDENT_ACADEMICS))]
    assert gpas == [(n, gpa) for n, (_, _, gpa) in SAMPLE_STUDENTS.items()]

    assert run(f"export --output={tmp_path / 'export'}", "store", "journal") == cli.OK
    [exported_file] = tmp_path.glob("export/sheet=1/*.csv")
    input_lines = (tmp_path / "rosters").read_text().splitlines()
    assert sorted(exported_file.read_text().splitlines()) == sorted(input_lines)

    assert (
        run(f"load --rosters={exported_file.parent}", "grades", "store", "journal")
        == cli.OK
    )
    assert [store.count(table) for table in NORMALISED_TABLES] == [3, 5, 15, 25, 9]
    assert run("check", *path_options) == cli.OK

    assert run("purge", *path_options) == cli.OK
    # Reset process-local state: outside tests, each command runs in a separate process.
    monkeypatch.setattr(parquet_store, "_own_versions", {})
    assert run("vacuum", "store", "journal") == cli.FINDINGS
    assert run("export-log --first-day=2020-01-01", "journal", "logs") == cli.OK
    assert "students retained" in "".join(
        f.read_text() for f in tmp_path.glob("logs/log*/*.txt")
    )
    assert run(f"snapshot --output={tmp_path / 'snapshot'}", *path_options) == cli.OK
    assert run("query --name=run_summary", "snapshot", "output") == cli.OK
    runs = rows(
        spark.read.parquet(str(tmp_path / "output")),
        "stage",
        "status",
        "missing_events",
    )
    stages = ("export", "load", "load", "publish", "purge", "vacuum")
    assert runs == [(stage, "completed", 0) for stage in stages]


def test_streaming_and_maintenance_commands(
    spark, run, store, report, tmp_path, capsys
):
    path_options = ("store", "report", "journal")

    def get_published_rows():
        return [(row[2], str(row[-1])) for row in rows(report.read(STUDENT_ACADEMICS))]

    def run_stream(command, batch_df, *options):
        batch_df.write.parquet(str(tmp_path / command / "inbox/1"))
        dir_args = (
            f"--{name}={tmp_path / command / name}" for name in ("inbox", "progress")
        )
        return run(" ".join([command, *dir_args]), *options)

    assert run("create", "store", "report") == cli.OK
    populate_store(
        store,
        grade_bands=[
            make_grade_band(1, 0, 49, "1.0"),
            make_grade_band(2, 50, 100, "3.0"),
        ],
    )
    initial_df = make_roster_df(spark, make_roster_row("1", ("Maps", "10")))
    assert run_stream("stream-load", initial_df, "store", "journal") == cli.OK
    assert run_stream("stream-publish", store.read(STUDENTS), *path_options) == cli.OK
    assert get_published_rows() == [("Quill", "1.00")]

    updated_df = make_roster_df(
        spark, make_roster_row("1", ("Maps", "90"), last_name="Reed")
    )
    updated_df.write.parquet(str(tmp_path / "roster"))
    for command in ("merge-students", "merge-marks"):
        assert run(command, "roster", "store", "journal") == cli.OK
    assert run("refresh", *path_options) == cli.OK
    assert get_published_rows() == [("Reed", "3.00")]

    assert run("purge --joined-before=2025-01-01", *path_options) == cli.OK
    assert get_published_rows() == []
    assert run("compact", "store") == cli.OK
    assert "students/00000002-added" in capsys.readouterr().out


def test_exit_codes_distinguish_failures_from_rejected_files(run, tmp_path):
    assert run("publish", "store", "report", "journal") == cli.FAILED
    (tmp_path / "rosters").write_text("no,such,header")
    assert run("load", "rosters", "grades", "store", "journal") == cli.FINDINGS


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"rollbook {command}" in capsys.readouterr().out
