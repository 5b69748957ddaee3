"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from heliomark.cli import discover_jobs
from heliomark.operators import skew
from heliomark.sources.tables import FleetTables
from tests.checks import assert_same_rows, run_reference_query


@pytest.fixture
def plan_of(spark, awkward_dir, configure, capsys):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(job_name):
        result_df = discover_jobs()[job_name](spark, awkward_dir)
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_telemetry", 0),
        ("format_forecast", 0),
        ("telemetry_range_fetch", 0),
        ("union_batches", 0),
        ("daily_weather_features", 1),
        ("day_ahead_weather_features", 1),
        ("hourly_profile_by_day_type", 1),
        ("label_by_peak_fraction", 2),
        ("label_rule_sweep", 2),
        ("low_generation_spells", 2),
        ("readings_with_known_forecast", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_export_aggregates_and_writes_in_one_shuffle(
    spark, awkward_dir, configure, shuffles_of_writes
):
    configure(skew.ROWS_PER_TASK_SETTING, 2000)
    exported_df = discover_jobs()["export_site_telemetry"](spark, awkward_dir)
    assert shuffles_of_writes == [1]
    assert_same_rows(
        exported_df, run_reference_query(awkward_dir, "export_site_telemetry")
    )


def test_export_scans_telemetry_twice(
    spark, awkward_dir, configure, metered, monkeypatch
):
    configure(skew.ROWS_PER_TASK_SETTING, 2000)
    telemetry_df = FleetTables(spark, awkward_dir).telemetry
    metered_df, rows_read = metered(telemetry_df)
    monkeypatch.setattr(FleetTables, "telemetry", metered_df)
    discover_jobs()["export_site_telemetry"](spark, awkward_dir)
    assert rows_read.value == 2 * telemetry_df.count()


@pytest.mark.parametrize("name", ["export_site_telemetry", "telemetry_upsert"])
def test_results_are_unchanged_when_hot_keys_are_aggregated_separately(
    spark, awkward_dir, configure, name
):
    configure(skew.ROWS_PER_SALT_SETTING, 200)
    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir),
        run_reference_query(awkward_dir, name),
    )


def test_scoring_joins_days_to_models_without_cross_join(plan_of):
    assert not re.search("Cartesian|NestedLoop", plan_of("decision_threshold_sweep"))


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "label_by_peak_fraction",
            {"site_id", "dates", "pv_1", "pv_2", "shed_pv"},
            "LessThan(dates,2023-08-30",
        ),
        (
            "calendar_parts",
            {"site_id", "issue_time", "forecasttimeoffset"},
            "IsNotNull(forecasttimeoffset)",
        ),
        (
            "temperature_forecast_error",
            {"site_id", "issue_time", "forecasttimeoffset", "air_temp"},
            "LessThanOrEqual(forecasttimeoffset,1445)",
        ),
    ],
)
def test_scan_applies_predicate_pushdown_and_column_pruning(
    plan_of, name, columns, pushed
):
    scan = next(
        line
        for line in plan_of(name).splitlines()
        if re.search(r"/(telemetry|forecasts)\.parquet", line)
    )
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])) == columns
    assert pushed in scan
