"""Test that streaming jobs match the batch result across incremental loads and failures between writes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliomark.models import online
from heliomark.operators import feed_health, labels, skew, telemetry, training
from heliomark.plans import datasets, labeling
from heliomark.schemas import SITE_DAY_KEY
from heliomark.sources.outputs import OutputFolder, SettingsMismatch
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import VersionedTable
from heliomark.streaming import csv_arrivals, feeds, learning, meters, outlook
from tests import fleets
from tests.checks import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    count_parquet_rows,
)
from tests.fleets import DAY, MINUTE, at, make_forecast, make_reading

FEEDS = ("telemetry", "forecasts")


@pytest.fixture(scope="module")
def tables(awkward_dir):
    return {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in fleets.COLUMNS
    }


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (meters.stream_resample_telemetry, "buckets"),
        (meters.stream_day_labels, "peaks"),
        (meters.stream_telemetry_gaps, "gaps"),
        (outlook.stream_latest_forecast, "current_forecasts"),
        (outlook.stream_regional_outlook, "outlook"),
        (outlook.stream_generation_vs_forecast, "hours"),
    ],
)
def test_result_is_independent_of_row_order_batching_and_restarts(
    spark, awkward_dir, tables, make_fleet, output_dir, stopping_before, job, last_table
):
    shuffled = {
        name: random.Random(6).sample(tables[name], len(tables[name])) for name in FEEDS
    }
    data_dir = make_fleet(**tables | {name: shuffled[name][::2] for name in FEEDS})
    job(spark, data_dir, output_dir)
    for name in FEEDS:
        fleets.append_table_file(data_dir, name, shuffled[name][1::2])
    with stopping_before(f"/{last_table}/versions"):
        job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir), run_reference_query(awkward_dir, job.__name__)
    )


@pytest.mark.parametrize(
    ("job", "most_rows"),
    [
        (meters.stream_resample_telemetry, 2),
        (meters.stream_telemetry_gaps, 3),
        (outlook.stream_latest_forecast, 1),
        (outlook.stream_generation_vs_forecast, 2),
    ],
)
def test_single_row_batch_writes_only_changed_rows(
    spark, make_fleet, output_dir, job, most_rows
):
    timestamps = [str(at("2022-06-02") + 90 * n * MINUTE) for n in range(400)]
    data_dir = make_fleet(
        telemetry=[make_reading(ts, 5.0) for ts in timestamps],
        forecasts=[make_forecast(ts, 10) for ts in timestamps],
    )
    job(spark, data_dir, output_dir)
    initial_row_count = count_parquet_rows(output_dir)
    fleets.append_table_file(
        data_dir, "telemetry", [make_reading("2022-06-09 00:10", 7.0)]
    )
    fleets.append_table_file(
        data_dir, "forecasts", [make_forecast("2022-06-09 00:20", 10)]
    )
    job(spark, data_dir, output_dir)
    assert 0 < count_parquet_rows(output_dir) - initial_row_count <= most_rows


def test_bucket_lookup_is_limited_to_months_with_existing_readings(
    spark, make_fleet, output_dir, monkeypatch, stopping_before
):
    lookup_calls = []

    def spy_lookup(fact_df, affected_buckets_df, *args):
        lookup_calls.append(collect_sorted_rows(affected_buckets_df, "bucket_start"))
        return skew.lookup(fact_df, affected_buckets_df, *args)

    monkeypatch.setattr(meters, "lookup", spy_lookup)
    data_dir = make_fleet(
        telemetry=[
            make_reading(f"2022-07-01 09:{minute}", 5.0) for minute in (45, 50, 55)
        ]
    )
    meters.stream_resample_telemetry(spark, data_dir, output_dir)
    null_correction = make_reading(
        "2022-07-01 09:50", None, received_at=at("2022-07-02")
    )
    fleets.append_table_file(
        data_dir,
        "telemetry",
        [
            null_correction,
            make_reading("2022-07-01 09:59", 7.0),
            make_reading("2022-07-01 10:00", 9.0),
        ],
    )
    with stopping_before("/buckets/versions"):
        meters.stream_resample_telemetry(spark, data_dir, output_dir)
    buckets_df = meters.stream_resample_telemetry(spark, data_dir, output_dir)
    june_buckets = [at("2022-06-30 23:50"), at("2022-06-30 23:55")]
    assert lookup_calls == [[], june_buckets, june_buckets]
    assert collect_sorted_rows(buckets_df, "bucket_start", "n_readings", "mean_pv") == [
        (at("2022-06-30 23:45"), 1, 5.0),
        (at("2022-06-30 23:55"), 2, 6.0),
        (at("2022-07-01 00:00"), 1, 9.0),
    ]


def test_resampling_ignores_duplicates_and_readings_missing_site_time_or_value(
    spark, make_fleet, output_dir
):
    data_dir = make_fleet()
    assert meters.stream_resample_telemetry(spark, data_dir, output_dir).isEmpty()
    valid_reading = make_reading("2022-06-01 12:00", 5.0)
    invalid_overrides = [
        {"site_id": None},
        {"utc_time": None},
        {"site_id": 2, "pv_1": fleets.NAN},
    ]
    for _ in range(2):
        fleets.append_table_file(
            data_dir,
            "telemetry",
            [
                valid_reading,
                valid_reading,
                *(valid_reading | override for override in invalid_overrides),
            ],
        )
        buckets_df = meters.stream_resample_telemetry(spark, data_dir, output_dir)
        assert collect_sorted_rows(buckets_df, *buckets_df.columns) == [
            (1, at("2022-06-01 02:00"), 1, 5.0, 5.0)
        ]


def test_stream_infers_channels_and_id_type_and_rejects_new_channel(
    spark, tmp_path, output_dir
):
    readings = [
        make_reading(f"2031-06-0{day} 12:00", 10.0, "aa-bb", pv_4=watts)
        for day, watts in [(1, 0.0), (2, 90.0)]
    ]
    fleets.append_table_file(
        tmp_path, "telemetry", readings, site_id=pa.string(), pv_4=pa.float64()
    )
    date_range = {"first_day": date(2031, 1, 1), "end_day": date(2032, 1, 1)}
    labeled_df = meters.stream_day_labels(spark, tmp_path, output_dir, **date_range)
    assert collect_sorted_rows(labeled_df, "site_id", "mean_mid_day", "pv_labeled") == [
        ("aa-bb", 10.0, "0"),
        ("aa-bb", 100.0, "1"),
    ]
    assert_same_rows(
        labeled_df.select(*labels.LABEL_COLUMNS),
        labeling.label_by_peak_fraction(spark, tmp_path, **date_range),
    )

    fleets.append_table_file(
        tmp_path,
        "telemetry",
        readings,
        site_id=pa.string(),
        pv_4=pa.float64(),
        pv_5=pa.float64(),
    )
    with pytest.raises(SettingsMismatch, match="pv_5"):
        meters.stream_day_labels(spark, tmp_path, output_dir, **date_range)


def test_new_peak_relabels_days_in_other_months(spark, make_fleet, output_dir):
    data_dir = make_fleet(
        telemetry=[
            make_reading("2022-06-01 12:00", 100.0, site_id) for site_id in (1, 2)
        ]
    )
    assert collect_sorted_rows(
        meters.stream_day_labels(spark, data_dir, output_dir), "pv_labeled"
    ) == ["1", "1"]
    fleets.append_table_file(
        data_dir, "telemetry", [make_reading("2023-01-05 08:00", 1000.0)]
    )
    labeled_rows = collect_sorted_rows(
        meters.stream_day_labels(spark, data_dir, output_dir),
        "site_id",
        "site_peak",
        "pv_labeled",
    )
    assert labeled_rows == [(1, 1000.0, "0"), (2, 100.0, "1")]


def test_stream_with_trigger_interval_runs_until_stopped(spark, make_fleet, output_dir):
    data_dir = make_fleet(telemetry=[make_reading("2022-06-01 08:00", 1.0)])
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            meters.stream_telemetry_gaps, spark, data_dir, output_dir, every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            fleets.append_table_file(
                data_dir, "telemetry", [make_reading("2022-06-01 10:00", 1.0)]
            )
            while (
                query.isActive
                and sum(progress.numInputRows for progress in query.recentProgress) < 2
            ):
                query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(future.result(), "gap_seconds") == [7200]


def test_backlog_is_processed_in_bounded_batches_and_late_readings_close_gap(
    spark, tmp_path, output_dir, configure
):
    configure(feeds.BATCH_BYTES_SETTING, 1)
    for local_times in (["08:00", "11:00", "12:00:01"], ["09:00", "10:00"]):
        fleets.append_table_file(
            tmp_path,
            "telemetry",
            [
                make_reading(f"2022-06-01 {local_time}", 1.0)
                for local_time in local_times
            ],
        )
    assert collect_sorted_rows(
        meters.stream_telemetry_gaps(spark, tmp_path, output_dir), "gap_seconds"
    ) == [3601]
    assert len(list(Path(output_dir).glob("gaps/versions/*.json"))) == 2


def test_arrival_lags_are_correct_when_one_arrival_time_spans_batches(
    spark, awkward_dir, tables, make_fleet, output_dir, stopping_before
):
    newest_first = sorted(tables["telemetry"], key=itemgetter("utc_time"), reverse=True)
    arrivals = sorted(newest_first, key=itemgetter("received_at", "site_id"))
    split_index = next(
        index
        for index, (prev_row, row) in enumerate(
            zip(arrivals, arrivals[1:], strict=False), start=1
        )
        if index > 500
        and prev_row["received_at"] == row["received_at"]
        and prev_row["utc_time"] > row["utc_time"]
    )
    data_dir = make_fleet(telemetry=arrivals[:split_index])
    meters.track_arrival_lags(spark, data_dir, output_dir)
    fleets.append_table_file(data_dir, "telemetry", arrivals[split_index:])
    with stopping_before("/marks/versions"):
        meters.track_arrival_lags(spark, data_dir, output_dir)
    lags_df = meters.track_arrival_lags(spark, data_dir, output_dir)
    assert_same_rows(
        lags_df, run_reference_query(awkward_dir, "stream_out_of_order_arrivals")
    )

    fleets.append_table_file(data_dir, "telemetry", arrivals[:1])
    fleets.append_table_file(data_dir, "telemetry", arrivals[-1:])
    assert (
        sum(
            collect_sorted_rows(
                meters.track_arrival_lags(spark, data_dir, output_dir), "n_rows"
            )
        )
        == len(arrivals) + 1
    )
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "received_at", "reason"
    )
    assert quarantined_rows == [(arrivals[0]["received_at"], "out_of_arrival_order")]


def test_replay_in_bounded_batches_preserves_arrival_order(
    spark, awkward_dir, output_dir, configure
):
    configure(feeds.BATCH_BYTES_SETTING, 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    lags_df = meters.stream_out_of_order_arrivals(
        spark, awkward_dir, output_dir, days_per_delivery=100_000
    )
    assert_same_rows(
        lags_df, run_reference_query(awkward_dir, "stream_out_of_order_arrivals")
    )
    assert len(list(Path(output_dir).glob("lags/versions/*.json"))) >= 3


def test_backlog_with_single_arrival_time_is_aggregated_instead_of_sorted(
    spark, configure
):
    configure(skew.BROADCAST_BYTES_SETTING, 0)
    configure(skew.ROWS_PER_SALT_SETTING, 100)
    latest_reading = make_reading("2022-06-30 12:00", 1.0)
    backlog = [
        make_reading(
            str(at("2022-06-01") + n * MINUTE), 1.0, received_at=at("2022-07-01")
        )
        for n in range(2000)
    ]
    readings_df = fleets.make_dataframe(spark, "telemetry", [latest_reading, *backlog])
    arrival_groups_df = feed_health.aggregate_by_arrival_time(readings_df)
    assert arrival_groups_df.count() == 2
    assert collect_sorted_rows(
        feed_health.arrival_lags(readings_df, arrival_groups_df), "n_rows", "n_over_day"
    ) == [(1, 0), (2000, 2000)]


def test_only_late_multi_row_arrival_groups_are_joined_back_to_readings(
    spark, monkeypatch
):
    dimension_row_counts = []

    def spy_lookup(fact_df, dimension_df, *args):
        dimension_row_counts.append(dimension_df.count())
        return skew.lookup(fact_df, dimension_df, *args)

    monkeypatch.setattr(feed_health, "lookup", spy_lookup)
    on_time_readings = [
        make_reading(str(at("2022-06-10 12:00") + n * MINUTE), 1.0) for n in range(61)
    ]
    late_reading = make_reading("2022-06-10 12:30", 1.0, received_at=at("2022-06-12"))
    event_times = [
        "2022-06-09 12:59",
        "2022-06-09 13:00",
        "2022-06-10 13:00",
        "2022-06-13 12:00",
    ]
    backlog = [
        make_reading(local_time, 1.0, received_at=at("2022-06-14"))
        for local_time in event_times
    ]
    readings_df = fleets.make_dataframe(
        spark, "telemetry", [*on_time_readings, late_reading, *backlog]
    )
    lags_df = feed_health.arrival_lags(
        readings_df, feed_health.aggregate_by_arrival_time(readings_df)
    )
    actual = collect_sorted_rows(
        lags_df, "n_rows", "n_behind", "n_over_day", "max_lag_seconds"
    )
    assert actual == [(1, 1, 0, 1800), (4, 2, 1, 86_460), (61, 0, 0, 0)]
    assert dimension_row_counts == [1]


def test_csv_exports_are_counted_exactly_once(
    spark, awkward_dir, tables, tmp_path, output_dir, stopping_before
):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    assert csv_arrivals.watch_telemetry_folder(spark, csv_dir, output_dir).isEmpty()
    for export in tables["telemetry_files"]:
        csv_path = csv_dir / f"site_id={export['site_id']}" / f"{export['file_id']}.csv"
        csv_path.parent.mkdir(exist_ok=True)
        csv_path.write_bytes((export["csv_text"] or "").encode())
    with stopping_before("versions/0000000003"):
        csv_arrivals.watch_telemetry_folder(
            spark, csv_dir, output_dir, files_per_batch=5
        )
    summary_df = csv_arrivals.watch_telemetry_folder(
        spark, csv_dir, output_dir, files_per_batch=5
    )
    assert_same_rows(
        summary_df, run_reference_query(awkward_dir, "stream_csv_arrivals")
    )
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "reason", "path"
    )
    assert ("no_pv_channel", "site_id=20/2.csv") in quarantined_rows
    assert [reason for reason, _ in quarantined_rows].count("empty_file") == 3


def test_online_classifier_predicts_before_training_and_resumes_after_failure(
    spark, sample_dir, output_dir, stopping_before
):
    with stopping_before("/model/versions/0000000002"):
        learning.stream_online_classifier(spark, sample_dir, output_dir)
    scored_pdf = (
        learning.stream_online_classifier(spark, sample_dir, output_dir)
        .toPandas()
        .sort_values("date")
    )
    assert not scored_pdf.duplicated(SITE_DAY_KEY).any()
    fleet = FleetTables(spark, sample_dir)
    days_with_midday_df = labels.aggregate_daily_totals(
        telemetry.filter_complete_readings(fleet.telemetry)
    ).where("n_mid > 0")
    eligible_days_df = training.filter_complete_days(
        datasets.build_day_ahead_weather(fleet)
    ).join(days_with_midday_df, SITE_DAY_KEY)
    assert sorted(
        zip(scored_pdf.site_id, scored_pdf.date, strict=True)
    ) == collect_sorted_rows(eligible_days_df, *SITE_DAY_KEY)
    assert set(
        collect_sorted_rows(
            learning.get_pending_site_days(spark, output_dir), "waiting_for"
        )
    ) == {"midday_readings", "forecast"}
    assert collect_sorted_rows(
        VersionedTable(OutputFolder(spark, output_dir, "test"), "model").read(),
        "n_learned",
    ) == [len(scored_pdf)]

    assert (scored_pdf.ready_on > scored_pdf.date).all()
    assert (scored_pdf.n_learned == scored_pdf.ready_on.rank(method="min") - 1).all()
    assert set(scored_pdf.probability[scored_pdf.n_learned == 0]) == {0.5}
    post_training_pdf = scored_pdf[scored_pdf.n_learned > 0]
    assert (
        np.mean(post_training_pdf.predicted == post_training_pdf.actual)
        > max(post_training_pdf.actual.mean(), 1 - post_training_pdf.actual.mean())
        + 0.1
    )


def test_online_predictions_are_independent_of_batching_and_include_late_site(
    spark, make_fleet, tmp_path, monkeypatch
):
    rng = random.Random(3)
    readings = []
    forecast_rows = []
    for site_id, delay in [(1, MINUTE), (2, 6 * DAY)]:
        for noon in (at("2031-06-01 12:00") + n * DAY for n in range(4)):
            irradiance = rng.uniform(50, 900)
            readings.append(
                make_reading(str(noon), irradiance, site_id, received_at=noon + delay)
            )
            readings.append(
                make_reading(
                    str(noon + MINUTE),
                    5 * irradiance,
                    site_id,
                    received_at=noon + delay + 2 * DAY,
                )
            )
            forecast_rows.append(
                make_forecast(
                    f"{(noon - DAY).date()} 06:45", 19 * 60 + 15, irradiance, site_id
                )
            )
    data_dir = make_fleet(
        telemetry=readings,
        forecasts=[*forecast_rows, make_forecast("2031-06-08 06:45", 10, site_id=3)],
    )
    single_batch_df = learning.stream_online_classifier(
        spark, data_dir, tmp_path / "at once", days_per_delivery=100_000
    )
    assert collect_sorted_rows(single_batch_df, "site_id") == [1] * 4 + [2] * 4

    monkeypatch.setattr(online, "DAYS_PER_TASK", 1)
    june_9_epoch_day = (date(2031, 6, 9) - date(1970, 1, 1)).days
    two_batch_df = learning.stream_online_classifier(
        spark, data_dir, tmp_path / "in two", days_per_delivery=june_9_epoch_day
    )
    assert_same_rows(two_batch_df, single_batch_df)
