import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from heliomark.functions import calendar, numeric, solar, times
from heliomark.functions.calendar import HourWindow
from tests.fleets import at


def make_timestamp_literal(text):
    return times.timestamp_literal(at(text))


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.sql("VALUES (1)").select(*columns).first())


def test_timestamp_literals_are_utc(evaluate):
    tz_aware = datetime(2022, 6, 1, 10, tzinfo=timezone(timedelta(hours=10)))
    assert (
        evaluate(
            times.timestamp_literal(tz_aware), times.timestamp_literal(date(2022, 6, 1))
        )
        == [at("2022-06-01")] * 2
    )


def test_to_local_handles_dst_transition(evaluate):
    local_times = (
        times.to_local(
            make_timestamp_literal(f"2022-10-01 {utc}"), F.lit("Australia/Melbourne")
        )
        for utc in ("15:55", "16:00")
    )
    assert evaluate(*local_times) == [at("2022-10-02 01:55"), at("2022-10-02 03:00")]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(evaluate):
    gap_timestamp = make_timestamp_literal("2022-10-02 02:33:10.5")
    assert evaluate(
        times.bucket_start(gap_timestamp, 5),
        times.format_iso(gap_timestamp),
        times.format_microseconds(gap_timestamp),
        times.parse_trusted_utc(times.format_utc(gap_timestamp)),
        times.interval_to_seconds(
            make_timestamp_literal("2022-10-02 01:33:11") - gap_timestamp
        ),
    ) == [
        at("2022-10-02 02:30"),
        "2022-10-02T02:33:10Z",
        "2022-10-02 02:33:10.500000",
        at("2022-10-02 02:33:10.5"),
        -3599,
    ]


@pytest.mark.parametrize(
    "text",
    [
        "2022-06-01 12:05:00+10:00",
        "2022-06-01 00:00:00-03:30",
        "2024-02-29 23:59:59+05:45",
    ],
)
def test_timestamp_with_utc_offset_round_trips(evaluate, text):
    local = times.parse_wall_clock(F.lit(text))
    utc = times.parse_utc(F.lit(text))
    assert evaluate(utc, times.format_zoned(local, utc)) == [
        at(text[:19]) - at(text).utcoffset(),
        text,
    ]


def test_invalid_timestamps_parse_as_null(evaluate):
    # Synthetic malformed timestamps.
    texts = [
        "2023-02-29 12:00:00+10:00",
        "2022-06-01 12:00:60+10:00",
        "2022-06-01T12:00:00+10:00",
        "",
    ]
    texts += [
        "2022-06-01 12:00:00+10:00\n",
        "0000-01-01 00:00:00+00:00",
        "2022-06-01 12:00:00+10:60",
    ]
    assert evaluate(*(times.parse_utc(F.lit(text)) for text in texts)) == [None] * len(
        texts
    )


@pytest.mark.parametrize(
    ("window", "hours"),
    [
        (HourWindow(11, 16), [*range(11, 17)]),
        (HourWindow(11, 1), [0, 1, *range(11, 24)]),
    ],
)
def test_hour_window_includes_full_hours_and_wraps_at_midnight(evaluate, window, hours):
    in_window = evaluate(
        *(
            window.contains(make_timestamp_literal(f"2022-06-01 {hour:02}:59"))
            for hour in range(24)
        )
    )
    assert [hour for hour in range(24) if in_window[hour]] == hours


def test_hour_window_rejects_hour_24():
    with pytest.raises(ValueError, match="between 0 and 23"):
        HourWindow(11, 24)


def test_season_features_use_365_day_period_in_leap_years(evaluate):
    first, last = (
        evaluate(*calendar.season_features(make_timestamp_literal(day)).values())
        for day in ("2024-01-01", "2024-12-31")
    )
    assert first == pytest.approx(last)


def test_daylight_minutes_at_melbourne_solstices(spark):
    def count_daylight_minutes(day):
        return F.sum(
            solar.daylight_flag(
                make_timestamp_literal(day) + times.minutes(F.col("id")),
                F.lit(-37.81),
                F.lit(144.96),
            )
        )

    assert tuple(
        spark.range(1440)
        .agg(count_daylight_minutes("2022-06-21"), count_daylight_minutes("2022-12-21"))
        .first()
    ) == (572, 887)


def test_snap_to_zero_safe_divide_and_clip(evaluate):
    null = F.lit(None).cast("double")
    assert evaluate(
        numeric.snap_to_zero(F.lit(math.sin(math.pi))),
        numeric.safe_divide(F.lit(0), F.lit(0)),
        numeric.clip(F.lit(7.0), 0.0, 1.0),
        numeric.clip(null, 0.0, 1.0),
    ) == [0.0, 0.0, 1.0, None]
