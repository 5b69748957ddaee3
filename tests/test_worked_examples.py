"""Test jobs against hand-computed results to catch bugs shared by a job and its reference SQL."""

from datetime import date

import pytest

from heliomark.operators import metrics
from heliomark.plans import acquisition, csv_ingest, labeling, monitoring
from tests.checks import collect_sorted_rows
from tests.fleets import NAN, at, make_export, make_forecast, make_reading


def june_date(day):
    return date(2022, 6, day)


def make_noon_readings(watts_by_day, site_id=1):
    return [
        make_reading(f"{june_date(day)} 12:00", float(watts), site_id)
        for day, watts in watts_by_day.items()
    ]


def test_forecast_gap_falls_back_to_latest_earlier_issue(spark, make_fleet):
    forecast_rows = [
        make_forecast("2022-06-02 06:45", 10),
        # On 3 June these are valid at 06:54, 06:55 (twice), 22:50 and 22:51.
        *(
            make_forecast("2022-06-03 05:00", lead)
            for lead in (114, 115, 115, 1070, 1071)
        ),
        make_forecast("2022-06-03 06:45", 966),
        make_forecast("2022-06-03 06:50", 10),
    ]
    gaps_df = acquisition.backfill_gap_fallback(
        spark,
        make_fleet(
            telemetry=make_noon_readings({1: 9, 2: 90, 3: 90}), forecasts=forecast_rows
        ),
    )
    assert collect_sorted_rows(
        gaps_df, "date", "pv_labeled", "fallback_issue_time", "n_usable"
    ) == [
        (june_date(1), "0", None, 0),
        (june_date(3), "1", at("2022-06-03 05:00"), 2),
    ]


def test_forecast_revisions_are_measured_against_latest_issue(spark, make_fleet):
    def make_noon_forecast(issue_time, lead, ghi, ghi10, ghi90, **overrides):
        return make_forecast(
            f"2022-06-01 {issue_time}",
            lead,
            ghi=ghi,
            ghi10=ghi10,
            ghi90=ghi90,
            **overrides,
        )

    forecast_rows = [
        make_noon_forecast("11:50", 10, 500.0, 0.0, 0.0),
        make_noon_forecast("11:00", 60, 470.0, 400.0, 500.0),
        make_noon_forecast("10:01", 119, 0.0, 0.0, 900.0),
        make_noon_forecast(
            "10:01", 119, 590.0, 501.0, 700.0, received_at=at("2022-06-01 10:30")
        ),
        make_noon_forecast("10:00", 120, 300.0, 200.0, 400.0),
        make_noon_forecast("09:00", 180, 100.0, NAN, 900.0),
    ]
    revisions_df = monitoring.forecast_revision_by_lead(
        spark, make_fleet(forecasts=forecast_rows)
    )
    actual = collect_sorted_rows(
        revisions_df, "lead_hour", "n_pairs", "mean_abs_revision", "band_share"
    )
    assert actual == [(1, 2, 60, 0.5), (2, 1, 200, 0)]


def test_feature_drift_is_normalized_by_stddev_of_prior_months(spark, make_fleet):
    ghi_by_day = {"06-01": 1.0, "06-02": 3.0, "07-01": 8.0, "07-02": NAN, "08-01": 4.0}
    forecast_rows = [
        make_forecast(f"2022-{day} 06:45", 1155, ghi) for day, ghi in ghi_by_day.items()
    ]
    drift_df = monitoring.monthly_feature_drift(
        spark, make_fleet(forecasts=forecast_rows)
    ).filter("feature = 'ghi_max'")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            drift_df, "month_start", "n_values", "n_missing", "month_mean", "shift"
        )
    ] == [
        (2, 0, 2.0, None),
        (1, 1, 8.0, 6.0),
        (1, 0, 4.0, 0.0),
    ]


def test_low_generation_spell_ends_at_high_or_unlabeled_day(spark, make_fleet):
    data_dir = make_fleet(
        telemetry=make_noon_readings({1: 20, 2: 5, 3: 100, 4: 29, 6: 1, 7: 30})
    )
    spells_df = labeling.low_generation_spells(spark, data_dir)
    assert collect_sorted_rows(
        spells_df, "start_date", "end_date", "n_days", "lowest_mid_day", "recovered"
    ) == [
        (june_date(1), june_date(2), 2, 5.0, True),
        (june_date(4), june_date(4), 1, 29.0, False),
        (june_date(6), june_date(6), 1, 1.0, True),
    ]


def test_low_day_is_flagged_suspect_when_most_neighbours_are_high(spark, make_fleet):
    watts_by_site = {
        1: {1: 0, 2: 0, 3: 9},
        2: {1: 9, 2: 0},
        3: {1: 9, 2: 9},
        4: {1: 9, 2: 0},
    }
    data_dir = make_fleet(
        telemetry=[
            row
            for site_id, watts_by_day in watts_by_site.items()
            for row in make_noon_readings(watts_by_day, site_id)
        ],
        sites=[
            (1, "VIC", "0800"),
            (2, "VIC", " 0800"),
            (3, "VIC", "0800"),
            (4, "VIC", "800"),
        ],
    )
    low_days_df = labeling.low_days_against_neighbours(spark, data_dir)
    assert collect_sorted_rows(
        low_days_df, "site_id", "date", "n_peers", "n_peers_high", "suspect"
    ) == [
        (1, june_date(1), 2, 2, True),
        (1, june_date(2), 2, 1, False),
        (2, june_date(2), 2, 1, False),
        (4, june_date(2), 0, 0, False),
    ]


def test_labeler_agreement_and_cohens_kappa(spark, make_fleet):
    data_dir = make_fleet(
        telemetry=make_noon_readings({1: 9, 2: 9, 3: 9, 4: 0, 5: 0, 6: 0}),
        observations=[
            (1, june_date(day), temperature)
            for day, temperature in enumerate([20.0, 20.0, 10.0, 10.0, 10.0], start=1)
        ],
    )
    count_columns = "both_high", "peak_only", "temperature_only", "both_low"
    (actual,) = collect_sorted_rows(
        labeling.labeler_agreement(spark, data_dir),
        *count_columns,
        "agreement",
        "kappa",
    )
    assert actual == pytest.approx((2, 1, 0, 2, 4 / 5, 8 / 13))


def test_threshold_sweep_selects_lowest_threshold_with_max_f1(spark):
    rows = [(1, 0.2, 0.0), (1, 0.4, 1.0), (1, 0.6, 0.0), (1, 0.8, 1.0)]
    predictions_df = spark.createDataFrame(
        rows, "model_id long, probability double, actual double"
    )
    columns = "threshold_percent", "tp", "fp", "fn", "tn", "f1", "best"
    sweep_rows = collect_sorted_rows(
        metrics.sweep_thresholds(predictions_df, ["model_id"]), *columns
    )
    assert [sweep_rows[percent - 1] for percent in (19, 20, 39, 40, 80)] == [
        (19, 2, 2, 0, 0, 2 / 3, False),
        (20, 2, 1, 0, 1, 0.8, True),
        (39, 2, 1, 0, 1, 0.8, False),
        (40, 1, 1, 1, 1, 0.5, False),
        (80, 0, 0, 2, 2, 0.0, False),
    ]


def test_column_catalog_infers_role_and_narrowest_type(spark, make_fleet):
    # Synthetic export with a duplicate header and a row with too few fields.
    header = ",time,pv_1,pv_nc,note,spare"
    timestamp = "2022-06-01 02:00:00+00:00"
    csv_text = "\n".join(
        [
            header,
            f"0,{timestamp},1,-2,7,",
            header,
            f"1,{timestamp},1e-05,NaN,ok,",
            "2,short",
        ]
    )
    catalog_df = csv_ingest.csv_column_catalog(
        spark, make_fleet(telemetry_files=[make_export(1, csv_text)])
    )
    assert collect_sorted_rows(
        catalog_df,
        "column_no",
        "column_name",
        "role",
        "inferred_type",
        "n_values",
        "n_missing",
    ) == [
        (1, "", "index", "integer", 2, 0),
        (2, "time", "time", "timestamp", 2, 0),
        (3, "pv_1", "pv", "double", 2, 0),
        (4, "pv_nc", "other", "integer", 1, 1),
        (5, "note", "other", "string", 2, 0),
        (6, "spare", "other", "empty", 0, 2),
    ]
