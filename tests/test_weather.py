from datetime import UTC, date
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from heliomark.operators import forecast_history, forecasts, skew, weather
from heliomark.operators.sites import DEFAULT_TIME_ZONE, with_local_time
from tests.checks import collect_sorted_rows
from tests.fleets import HOUR, NAN, make_dataframe, at, make_forecast


def test_daily_issue_window_is_half_open_and_horizon_is_inclusive(spark):
    forecast_rows = [
        make_forecast(f"2022-06-01 06:{minute}", lead)
        for minute in (44, 45, 50)
        for lead in (5, 10, 12, 965, 970)
    ]
    valid_times = collect_sorted_rows(
        forecasts.daily_forecasts(make_dataframe(spark, "forecasts", forecast_rows)),
        "valid_time",
    )
    assert valid_times == [
        at("2022-06-01 06:55"),
        at("2022-06-01 06:57"),
        at("2022-06-01 22:50"),
    ]


def test_midnight_anchor_uses_forecast_issued_previous_evening(spark):
    forecasts_df = make_dataframe(
        spark,
        "forecasts",
        [make_forecast("2022-05-31 23:47", 10), make_forecast("2022-06-01 06:47", 10)],
    )
    assert collect_sorted_rows(
        forecasts.daily_issues(forecasts_df, anchor_hour=0), "anchor_date"
    ) == [date(2022, 6, 1)]


def test_daily_statistics_skip_missing_values_and_keep_days_without_midday_hours(spark):
    ghi_by_day_hour = {
        "01 01": 20.0,
        "01 02": 10.0,
        "01 06": NAN,
        "01 10": 90.0,
        "01 11": 60.0,
        "02 07": 5.0,
    }
    forecasts_df = make_dataframe(
        spark,
        "forecasts",
        [
            make_forecast(f"2022-06-{day_hour}:00", 0, ghi)
            for day_hour, ghi in ghi_by_day_hour.items()
        ],
    )
    assert collect_sorted_rows(
        weather.features_by_issue_day(forecasts_df),
        "hour",
        *(f"ghi_{statistic}" for statistic in weather.STATISTICS),
    ) == [
        (6.0, 45.0, 90.0, 10.0, 40.0, 60.0, 20.0),
        (7.0, 5.0, 5.0, 5.0, None, None, None),
    ]


def test_utc_offset_lookup_matches_zoneinfo(spark):
    zones = {
        1: "Australia/Lord_Howe",
        2: "America/St_Johns",
        3: "Asia/Kathmandu",
        4: "Australia/Nowhere",
    }
    sites_df = make_dataframe(
        spark, "sites", [{"site_id": n, "time_zone": zone} for n, zone in zones.items()]
    )
    timestamps = [at("2019-09-01") + 5 * step * HOUR for step in range(3000)]
    readings_df = make_dataframe(
        spark, "telemetry", [(n, ts) for n in range(1, 6) for ts in timestamps]
    )
    valid_zones = {1: zones[1], 2: zones[2], 3: zones[3]}
    localized_rows = (
        with_local_time(readings_df, sites_df, "utc_time")
        .select("site_id", "utc_time", "local_time")
        .collect()
    )
    assert len(localized_rows) == 5 * len(timestamps)
    for site_id, utc_time, local_time in localized_rows:
        zone = ZoneInfo(valid_zones.get(site_id, DEFAULT_TIME_ZONE))
        assert local_time == utc_time.replace(tzinfo=UTC).astimezone(zone).replace(
            tzinfo=None
        )


def test_as_of_join_matches_only_received_and_unexpired_forecasts(spark):
    forecast_rows = [
        make_forecast("2022-06-01 00:00", 120, 1.0),
        make_forecast("2022-06-01 01:00", 60, 2.0, received_at=at("2022-06-01 03:30")),
        make_forecast("2022-06-01 01:00", 60, NAN, received_at=at("2022-06-01 04:00")),
    ]
    reading_times = [
        "01:59:59",
        "02:00:00",
        "03:29:59",
        "03:30:00",
        "04:59:59",
        "05:00:00",
    ]
    readings_df = make_dataframe(
        spark,
        "telemetry",
        [(1, at(f"2022-06-01 {reading_time}")) for reading_time in reading_times],
    ).drop("received_at")
    joined_df = forecast_history.join_forecasts_as_of(
        readings_df, make_dataframe(spark, "forecasts", forecast_rows)
    )
    actual = [
        (issue_time and issue_time.hour, ghi)
        for _, issue_time, ghi in collect_sorted_rows(
            joined_df, "utc_time", "issue_time", "ghi"
        )
    ]
    assert actual == [
        (None, None),
        (0, 1.0),
        (0, 1.0),
        (1, 2.0),
        (1, None),
        (None, None),
    ]


def test_as_of_join_partition_count_scales_with_reading_count(spark, configure):
    configure(skew.ROWS_PER_TASK_SETTING, 100)
    readings_df = make_dataframe(
        spark,
        "telemetry",
        [(site_id, at("2022-06-01 02:30")) for site_id in range(2000)],
    )
    duplicate_forecasts_df = make_dataframe(
        spark, "forecasts", [make_forecast("2022-06-01 00:00", 120, 5.0)] * 50
    )
    joined_df = forecast_history.join_forecasts_as_of(
        readings_df.drop("received_at"), duplicate_forecasts_df
    )
    result_pdf = joined_df.select(
        "site_id", "ghi", F.spark_partition_id().alias("task")
    ).toPandas()
    assert len(result_pdf) == 2000 and result_pdf.dropna().site_id.tolist() == [1]
    assert result_pdf.task.value_counts().max() < 150
