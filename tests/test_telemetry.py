import pytest

from heliomark.operators import telemetry
from heliomark.plans import analysis, features
from heliomark.schemas import FORECAST_SCHEMA, SchemaError, require_schema
from heliomark.sources.tables import FleetTables
from tests.checks import collect_sorted_rows
from tests.fleets import NAN, make_dataframe, at, make_reading


def test_pv_channels_are_detected_by_column_name():
    column_names = [
        "pv_1",
        "shed_pv",
        "pv_3_nc",
        "pv_ncell",
        "pv2_NC",
        "PV_limit",
        "load_1",
    ]
    assert telemetry.pv_channels(column_names) == ["pv_1", "shed_pv", "pv2_NC"]


def test_completeness_filter_checks_only_pv_channels(spark):
    readings_df = spark.createDataFrame(
        [
            (1.0, 2.0, 9.0, None),
            (None, 2.0, 9.0, 1.0),
            (NAN, 2.0, 9.0, 1.0),
            (4.0, 0.0, NAN, 1.0),
        ],
        "`pv.east` double, `pv café` double, pv_3_nc double, load_1 double",
    )
    cleaned_df = telemetry.fill_null_channels(
        telemetry.filter_complete_readings(readings_df)
    )
    assert collect_sorted_rows(cleaned_df, "pv_all", "pv_3_nc", "load_1") == [
        (3.0, 9.0, 0.0),
        (4.0, 0.0, 1.0),
    ]


def test_telemetry_without_pv_channel_raises_schema_error(spark, make_fleet):
    data_dir = make_fleet()
    no_pv_df = make_dataframe(spark, "telemetry", []).drop("pv_1", "pv_2", "shed_pv")
    no_pv_df.write.mode("overwrite").parquet(f"{data_dir}/telemetry.parquet")
    for job in (features.clean_telemetry, features.training_table):
        with pytest.raises(SchemaError, match="no PV channel"):
            job(spark, data_dir)


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    forecasts_df = make_dataframe(spark, "forecasts", [])
    forecasts_df.drop("ghi", "issue_time").write.parquet(
        str(tmp_path / "forecasts.parquet")
    )
    with pytest.raises(
        SchemaError, match="forecasts lacks required columns: issue_time, ghi"
    ):
        FleetTables(spark, tmp_path).forecasts.count()
    with pytest.raises(SchemaError, match="dni is string, not double"):
        require_schema(
            forecasts_df.withColumn("dni", forecasts_df.dni.cast("string")),
            FORECAST_SCHEMA,
            "forecasts",
        )


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    ts_literal = "TIMESTAMP '2022-10-02 02:30:00.25Z'"
    source_df = spark.sql(
        f"SELECT 1L AS site_id, {ts_literal} AS utc_time, {ts_literal} AS dates, {ts_literal} AS received_at"
    )
    source_df.write.parquet(str(tmp_path / "telemetry.parquet"))
    assert collect_sorted_rows(FleetTables(spark, tmp_path).telemetry, "utc_time") == [
        at("2022-10-02 02:30:00.25")
    ]


def test_energy_yield_forward_fills_readings_for_at_most_one_hour(spark, make_fleet):
    readings = [
        make_reading("2022-06-01 10:45", 999.0),
        make_reading("2022-06-01 10:45", 100.0, received_at=at("2022-06-05")),
        make_reading("2022-06-01 11:00", 5.0),
        make_reading("2022-06-01 11:00", None, received_at=at("2022-06-05")),
        make_reading("2022-06-01 11:15", 200.0),
        make_reading("2022-06-01 23:30", 40.0),
        make_reading("2022-06-02 00:15", 700.0),
    ]
    data_dir = make_fleet(
        telemetry=readings, sites=[{"site_id": 1, "capacity_w": 1000.0}]
    )
    daily_yields = collect_sorted_rows(
        analysis.daily_energy_yield(spark, data_dir),
        "peak_w",
        "covered_hours",
        "energy_wh",
        "full_load_hours",
    )
    assert daily_yields == [
        (200.0, 0.5 + 1 + 0.75, 50 + 200 + 30, 0.28),
        (700.0, 0.0, 0.0, 0.0),
    ]
