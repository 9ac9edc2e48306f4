import csv
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from spendlake import cli
from tests.support.tables import (
    make_charge,
    make_export,
    make_export_line,
    write_exports,
    write_table,
)


def test_report_prints_and_saves_after_incremental_load(
    spark, tmp_path, warehouse_dir, capsys
):
    line = make_export_line("20", project_name='"The ""A"" team"')
    landing_dir = write_exports(tmp_path / "landing", {"a.csv": make_export(line)})
    cli.main(["incremental-load", landing_dir, warehouse_dir])
    assert "|loaded|1" in capsys.readouterr().out

    cli.main(["cost-by-project", warehouse_dir, "--min-cost", "19.99"])
    assert '|20.00     |The "A" team|' in capsys.readouterr().out

    cli.main(
        [
            "cost-by-project",
            warehouse_dir,
            "--save",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    (output_file,) = tmp_path.glob("out/*.csv")
    rows = list(csv.reader(output_file.read_text().splitlines()))
    assert rows == [["total_cost", "project_name"], ["20.00", 'The "A" team']]


def test_stream_respects_max_bytes_flag_and_runs_to_completion(
    spark, tmp_path, warehouse_dir, capsys
):
    for name in "ab":
        write_table(tmp_path / f"inbox/{name}.parquet", "cost_facts", [make_charge()])
    cli.main(
        [
            "track-latest-invoices",
            f"{tmp_path}/inbox",
            warehouse_dir,
            "--max-bytes",
            "1",
        ]
    )
    cli.main(["unused-folders", warehouse_dir])
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert "/latest_invoices/v1-" in unused_dir


@pytest.mark.parametrize(
    ("command", "flag", "text", "value"),
    [
        ("report-suite-run", "invoice-date", "2024-02-29", date(2024, 2, 29)),
        ("cost-by-service", "min-cost", "0.10", Decimal("0.1")),
        ("similar-projects", "min-similarity", "0.9", Fraction(9, 10)),
        ("top-cost-rows", "limit", "3", 3),
    ],
)
def test_flags_are_parsed_as_parameter_types(command, flag, text, value, capsys):
    parser = cli.build_parser()
    options = parser.parse_args([command, "source", f"--{flag}", text])
    assert getattr(options, flag.replace("-", "_")) == value
    with pytest.raises(SystemExit):
        parser.parse_args([command, "source", f"--{flag}", "much"])
    assert "'much' is not a valid" in capsys.readouterr().err


def test_missing_path_exits_with_short_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["monthly-cost", f"{tmp_path}/nowhere"])
    assert "spendlake: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    for command in cli.COMMANDS:
        assert command in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([command, "--help"])
        assert f"usage: spendlake {command}" in capsys.readouterr().out
