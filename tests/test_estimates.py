"""Test that approximate aggregates stay within their error bounds and that injected capacity changes are detected."""

import random
from datetime import date

import pytest

from heliomark.plans import analysis, monitoring
from heliomark.sql_definitions import get_definition
from tests import fleets
from tests.checks import run_reference_query, collect_sorted_rows, run_sql
from tests.fleets import DAY, MINUTE, NAN, at, make_forecast, make_reading


def assert_within_rank_error(values, estimate, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_generation_quantiles(spark, fleet_dir):
    values_by_site = dict(
        list(
            run_reference_query(fleet_dir, "sum_channels")
            .to_pandas()
            .groupby("site_id")
            .pv_all
        )
    )
    actual = monitoring.approx_generation_quantiles(spark, fleet_dir).collect()
    assert sorted(row.site_id for row in actual) == sorted(values_by_site)
    for row in actual:
        values = values_by_site[row.site_id]
        assert (row.n_readings, row.peak_w) == (len(values), values.max())
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_within_rank_error(values, estimate, quantile, 0.002)


def test_forecast_distribution(spark, fleet_dir):
    exact = run_sql(
        fleet_dir,
        f"SELECT date_trunc('month', valid_time)::DATE AS month, measure, value FROM ({get_definition('forecast_values')})",
    )
    groups = dict(list(exact.to_pandas().dropna().groupby(["month", "measure"]).value))
    actual = monitoring.approx_forecast_distribution(spark, fleet_dir).collect()
    assert sorted((row.month_start, row.measure) for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row.month_start, row.measure]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_within_rank_error(values, estimate, quantile, 0.005)


def test_fleet_coverage(spark, fleet_dir):
    exact = run_sql(
        fleet_dir,
        f"""
        SELECT coalesce(region_code, 'all'), coalesce(month, 'all'), count(*), count(DISTINCT site_id),
            count(DISTINCT (site_id, time_bucket(INTERVAL 5 MINUTE, utc_time)))
        FROM (SELECT *, strftime(utc_time, '%Y-%m') AS month FROM ({get_definition("sum_channels")}))
        JOIN ({get_definition("site_facts")}) USING (site_id)
        GROUP BY CUBE (region_code, month)
        HAVING count(*) > 0
        """,
    )
    actual = sorted(monitoring.approx_fleet_coverage(spark, fleet_dir).collect())
    for row, expected in zip(
        actual, sorted(tuple(row.values()) for row in exact.to_pylist()), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_coverage_estimates(spark, make_fleet):
    timestamps = [str(at("2022-06-01 10:00") + 5 * n * MINUTE) for n in range(14_000)]
    readings = [make_reading(timestamp, 1.0) for timestamp in timestamps]
    data_dir = make_fleet()
    fleets.append_table_file(data_dir, "telemetry", readings)
    baseline = collect_sorted_rows(
        monitoring.approx_fleet_coverage(spark, data_dir),
        "region_code",
        "year_month",
        "n_sites",
        "n_slots",
    )
    fleets.append_table_file(data_dir, "telemetry", readings[::-1])
    with_duplicates = collect_sorted_rows(
        monitoring.approx_fleet_coverage(spark, data_dir),
        "region_code",
        "year_month",
        "n_sites",
        "n_slots",
    )
    assert baseline == with_duplicates
    assert [n_slots for *_, n_slots in baseline] == pytest.approx(
        [8640, 5360, 14_000] * 2, rel=0.05
    )


def make_sixty_day_fleet(capacity_fn_by_site):
    """Generate 60 days of noisy noon readings and their forecasts, including a 15-day low-irradiance period.

    `capacity_fn_by_site` maps each site ID to a function that returns its capacity fraction for a day index.
    """
    rng = random.Random(5)
    first_day = at("2022-06-01 12:00")
    readings, forecasts = [], []
    for site_id, capacity_fn in capacity_fn_by_site.items():
        for day in range(60):
            irradiance = (
                rng.uniform(200, 300) if 35 <= day < 50 else rng.uniform(500, 900)
            )
            noon = first_day + day * DAY
            readings += [
                make_reading(
                    str(noon),
                    5 * irradiance * capacity_fn(day) * rng.uniform(0.9, 1.1),
                    site_id,
                )
            ] * 2
            forecasts.append(
                make_forecast(
                    f"{(noon - DAY).date()} 06:45", 19 * 60 + 15, irradiance, site_id
                )
            )
    return readings, forecasts


def test_detects_pv_string_failure_and_short_outage_and_excludes_spike_from_peak(
    spark, make_fleet
):
    readings, forecasts = make_sixty_day_fleet(
        {
            1: lambda day: 1.0 if day < 30 else 0.8,
            2: lambda day: 1.0 if day < 30 else 2 / 3,
            3: lambda day: 0.0 if 20 <= day < 23 else 1.0,
            **dict.fromkeys(range(4, 40), lambda day: 1.0),
        }
    )
    data_dir = make_fleet(
        telemetry=[*readings, make_reading("2022-07-25 09:00", 60_000.0, 2)],
        forecasts=forecasts,
    )
    changes_df = analysis.capacity_change_detection(spark, data_dir)
    actual = collect_sorted_rows(
        changes_df, "site_id", "change_date", "relative_change", "new_peak_w"
    )
    assert [change[:3] for change in actual] == [
        (1, date(2022, 7, 1), pytest.approx(-0.2, abs=0.05)),
        (2, date(2022, 7, 1), pytest.approx(-1 / 3, abs=0.05)),
        (3, date(2022, 6, 21), -1.0),
        (3, date(2022, 6, 24), 1.0),
    ]
    assert actual[1][3] == max(
        row["pv_1"]
        for row in readings
        if row["site_id"] == 2 and row["dates"].month > 6
    )


def test_capacity_change_detection_ignores_weather_and_isolated_outliers(
    spark, make_fleet
):
    readings, forecasts = make_sixty_day_fleet(
        {
            1: lambda day: 1.0 if day < 30 else 0.5,
            2: lambda day: 0.0 if 20 <= day < 28 else 1.0,
            3: lambda day: {15: 0.0, 16: 0.0, 40: 9.0, 45: NAN}.get(day, 1.0),
            4: lambda day: 0.0,
        }
    )
    changes_df = analysis.capacity_change_detection(
        spark, make_fleet(telemetry=readings, forecasts=forecasts)
    )
    actual = collect_sorted_rows(
        changes_df,
        "site_id",
        "change_date",
        "direction",
        "relative_change",
        "new_peak_w",
    )
    assert [change[:4] for change in actual] == [
        (1, date(2022, 7, 1), "drop", pytest.approx(-0.5, abs=0.1)),
        (2, date(2022, 6, 21), "drop", -1.0),
        (2, date(2022, 6, 29), "rise", 1.0),
    ]
    watts_after_failure = [
        row["pv_1"]
        for row in readings
        if row["site_id"] == 1 and row["dates"] >= at("2022-07-01")
    ]
    assert [change[4] for change in actual[:2]] == [max(watts_after_failure), 0.0]
