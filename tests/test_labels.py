from datetime import date
from statistics import fmean

import pytest

from heliomark.plans import labeling
from tests.checks import run_reference_query, collect_sorted_rows
from tests.fleets import DEAD, make_reading

BOUNDARY_READINGS = {
    "2022-05-31 12:00": 1000.0,
    "2022-06-01 11:00": 20.0,
    "2022-06-01 16:55": 40.0,
    "2022-06-01 17:00": 0.0,
    "2022-06-02 12:00": 29.0,
    "2022-06-03 10:55": 100.0,
    "2023-08-30 12:00": 1000.0,
}


def test_peak_is_computed_per_site_and_includes_unlabeled_days(spark, make_fleet):
    readings = [make_reading(*entry) for entry in BOUNDARY_READINGS.items()] + [
        make_reading("2022-06-01 03:00", 9e9, site_id=2)
    ]
    data_dir = make_fleet(telemetry=readings)
    assert collect_sorted_rows(
        labeling.label_by_peak_fraction(spark, data_dir),
        "date",
        "mean_mid_day",
        "pv_labeled",
    ) == [
        (date(2022, 6, 1), 30.0, "1"),
        (date(2022, 6, 2), 29.0, "0"),
    ]
    custom_rule_labels = labeling.label_by_peak_fraction(
        spark, data_dir, last_hour=13, peak_fraction=0.25
    )
    assert collect_sorted_rows(custom_rule_labels, "mean_mid_day", "pv_labeled") == [
        (20.0, "0"),
        (29.0, "1"),
    ]


def test_short_month_padding_shifts_temperatures_aligned_by_position_but_not_by_date(
    spark, make_fleet
):
    data_dir = make_fleet(
        telemetry=[make_reading(f"2022-06-0{day} 03:00", 1.0) for day in range(1, 6)],
        temperature_lists=[(1, [10.0, 20.0], [30.0, 40.0, 50.0])],
        observations=[(1, date(2022, 6, day), 10.0 * day) for day in range(1, 6)],
    )
    days = collect_sorted_rows(
        labeling.label_by_temperature(spark, data_dir),
        "alignment",
        "date",
        "winter_weather",
        "pv_labeled",
    )
    assert [day[2:] for day in days[:5]] == [
        (10, "0"),
        (20, "0"),
        (30, "1"),
        (40, "1"),
        (50, "1"),
    ]
    assert [day[2:] for day in days[5:]] == [
        (10, "0"),
        (20, "1"),
        (0, "0"),
        (30, "1"),
        (40, "1"),
    ]


def test_summer_temperature_lists_label_days_starting_in_december(spark, make_fleet):
    data_dir = make_fleet(
        telemetry=[
            make_reading(f"2022-{day} 12:00", 1.0)
            for day in ("11-30", "12-01", "12-02")
        ],
        temperature_lists=[{"site_id": 1, "december": [35.0], "january": [20.0]}],
    )
    summer_labels = labeling.label_by_temperature_position(
        spark, data_dir, months=["december", "january"], first_day=date(2022, 12, 1)
    )
    assert collect_sorted_rows(summer_labels, "date", "pv_labeled") == [
        (date(2022, 12, 1), "1"),
        (date(2022, 12, 2), "0"),
    ]


def fit_two_means(values):
    low_center, high_center, assignments = min(values), max(values), None
    while assignments != (
        assignments := [
            value >= (low_center + high_center) / 2 - 1e-9 for value in values
        ]
    ):
        high_center = fmean(
            [
                value
                for value, is_high in zip(values, assignments, strict=True)
                if is_high
            ]
            or [high_center]
        )
        low_center = fmean(
            [
                value
                for value, is_high in zip(values, assignments, strict=True)
                if not is_high
            ]
            or [low_center]
        )
    return low_center, high_center, ["1" if is_high else "0" for is_high in assignments]


def test_two_means_matches_reference_implementation(spark, awkward_dir):
    actual = (
        labeling.two_means_day_labels(spark, awkward_dir).toPandas().sort_values("date")
    )
    expected = (
        run_reference_query(awkward_dir, "label_by_peak_fraction")
        .to_pandas()
        .sort_values("date")
    )
    assert len(actual) == len(expected)
    for site_id, days in expected.groupby("site_id"):
        low_center, high_center, expected_labels = fit_two_means(
            list(days.mean_mid_day)
        )
        actual_days = actual[actual.site_id == site_id]
        assert list(actual_days.pv_labeled) == expected_labels
        assert [
            *actual_days.low_center.unique(),
            *actual_days.high_center.unique(),
        ] == pytest.approx([low_center, high_center])
    assert set(actual[actual.site_id == DEAD].pv_labeled) == {"1"}
