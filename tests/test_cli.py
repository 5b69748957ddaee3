from datetime import date

import pytest

from heliomark import cli
from tests.checks import collect_sorted_rows
from tests.fleets import make_reading


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_option_types_match_job_parameter_types():
    argv = (
        "classify_days_from_stores data --site-ids 4 5 --first-day 2022-07-01".split()
    )
    args = cli.build_parser().parse_args(argv)
    assert (args.site_ids, args.first_day, args.end_day) == (
        [4, 5],
        date(2022, 7, 1),
        date(2023, 8, 30),
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            "classify_days_by_temperature data --labeler moon".split()
        )


def test_command_runs_job_and_saves_result(spark, make_fleet, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = make_fleet(
        telemetry=[
            make_reading("2022-06-01 12:00", 40.0),
            make_reading("2022-06-02 12:00", 100.0),
        ]
    )
    cli.main(
        [
            "label_by_peak_fraction",
            data_dir,
            "--peak-fraction",
            "0.5",
            "--save-to",
            output_dir,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "mean_mid_day", "pv_labeled"
    ) == [(40.0, "0"), (100.0, "1")]
