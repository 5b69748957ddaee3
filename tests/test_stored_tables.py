"""Test incrementally maintained tables: which data a merge rewrites, failure recovery and idempotent reruns."""

import shutil
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from heliomark import session
from heliomark.operators import skew
from heliomark.plans import features, maintenance, scoring
from heliomark.sources import versioned
from heliomark.sources.outputs import OutputFolder, SettingsMismatch
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import LoadId, VersionedTable
from tests.checks import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    count_parquet_rows,
)
from tests.fleets import at, make_forecast, make_reading

JUNE, JULY = date(2022, 6, 15), date(2022, 7, 15)


@pytest.fixture
def folder(spark, output_dir):
    return OutputFolder(spark, output_dir, "test")


def make_daily_counts_df(spark, *days):
    return session.create_local_dataframe(
        spark, ({"date": day, "n": 1} for day in days), "date date, n long"
    )


def add_up(table):
    return table.groupBy("date").agg(F.sum("n").alias("n"))


def test_merge_writes_only_affected_keys_and_is_idempotent_per_load(spark, folder):
    VersionedTable(folder, "t", "date").merge(
        make_daily_counts_df(spark, JUNE, JULY), add_up, LoadId("feed", 0)
    )
    table = VersionedTable(folder, "t", "date")
    for load_number in (0, 1, 1):
        table.merge(
            make_daily_counts_df(spark, JULY), add_up, LoadId("feed", load_number)
        )
    assert collect_sorted_rows(table.read(), "date", "n") == [(JUNE, 1), (JULY, 2)]
    assert collect_sorted_rows(table.read_previous(), "date", "n") == [
        (JUNE, 1),
        (JULY, 1),
    ]
    assert count_parquet_rows(folder.location) == 3


def test_existing_table_keeps_original_partitioning(spark, folder, configure):
    VersionedTable(folder, "t", "date").merge(make_daily_counts_df(spark, JUNE), add_up)
    configure(versioned.PERIOD_SETTING, "day")
    table = VersionedTable(folder, "t")
    table.merge(make_daily_counts_df(spark, JUNE), add_up)
    assert collect_sorted_rows(table.read(), "date", "n") == [(JUNE, 2)]
    VersionedTable(folder, "new", "date").upsert(make_daily_counts_df(spark, JUNE))
    partitions = {
        (path.parts[-4], path.name)
        for path in Path(folder.location).glob("*/data/*/part=*")
    }
    assert partitions == {("t", "part=2022-06-01"), ("new", "part=2022-06-15")}


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, folder):
    first_writer = VersionedTable(folder, "t", "date")
    second_writer = VersionedTable(folder, "t", "date")
    first_writer.merge(make_daily_counts_df(spark, JUNE), add_up)
    with pytest.raises(FileExistsError):
        second_writer.merge(make_daily_counts_df(spark, JULY), add_up)
    assert collect_sorted_rows(VersionedTable(folder, "t").read(), "date") == [JUNE]


def test_run_deletes_only_its_own_expired_versions(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    VersionedTable(folder, "t").overwrite(make_daily_counts_df(spark, JUNE))
    table = VersionedTable(folder, "t")
    for _ in range(3):
        table.overwrite(make_daily_counts_df(spark, JUNE))
    retained_versions = sorted(
        int(path.parent.name[:10])
        for path in Path(folder.path("t")).glob("data/*/part=*")
    )
    assert retained_versions == [1, 3, 4]

    superseded_paths = [
        Path(path)
        for path in collect_sorted_rows(
            maintenance.superseded_files(spark, folder.location), "path"
        )
    ]
    assert sorted(
        int(path.parent.name[:10]) for path in superseded_paths if path.is_dir()
    ) == [1, 3]
    for path in filter(Path.is_dir, superseded_paths):
        shutil.rmtree(path)
    assert collect_sorted_rows(VersionedTable(folder, "t").read(), "date") == [JUNE]


def test_compaction_skips_large_layer_and_preserves_deletes(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    table = VersionedTable(folder, "t", "date")
    base_df = spark.range(20_000).select(
        F.col("id").alias("site_id"), F.lit(JUNE).alias("date"), F.lit(0).alias("n")
    )
    table.upsert(base_df)
    table.revise(base_df.filter("site_id < 2").drop("n"), base_df.filter("site_id = 1"))
    for n in (1, 2, 3):
        table.upsert(
            base_df.filter(F.col("site_id").isin(2, 2 + n)).withColumn("n", F.lit(n))
        )
    assert collect_sorted_rows(table.read().filter("site_id < 7"), "site_id", "n") == [
        (1, 0),
        (2, 3),
        (3, 1),
        (4, 2),
        (5, 3),
        (6, 0),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert count_parquet_rows(folder.location) < 20_030


def test_partition_can_be_emptied_and_repopulated(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 1)
    table = VersionedTable(folder, "t", "date")
    table.upsert(make_daily_counts_df(spark, JUNE, JULY))
    table.revise(
        make_daily_counts_df(spark, JULY).drop("n"), make_daily_counts_df(spark)
    )
    assert collect_sorted_rows(table.read(), "date") == [JUNE]
    table.merge(
        make_daily_counts_df(spark, JULY, JULY + timedelta(days=1), JULY), add_up
    )
    assert collect_sorted_rows(table.read(), "date", "n") == [
        (JUNE, 1),
        (JULY, 2),
        (JULY + timedelta(days=1), 1),
    ]


def test_interrupted_upsert_stays_readable_and_completes_on_rerun_with_different_cutoff(
    spark, awkward_dir, folder, stopping_before
):
    with stopping_before("versions/0000000002"):
        maintenance.telemetry_upsert(spark, awkward_dir, folder.location)
    (max_received_at,) = (
        VersionedTable(folder, "current_telemetry")
        .read()
        .agg(F.max("received_at"))
        .first()
    )
    assert max_received_at < maintenance.INITIAL_LOAD_END
    result_df = maintenance.telemetry_upsert(
        spark, awkward_dir, folder.location, cut=at("2022-06-20 03:00")
    )
    assert_same_rows(result_df, run_reference_query(awkward_dir, "telemetry_upsert"))


def test_deliveries_are_merged_and_written_in_one_shuffle(
    spark, awkward_dir, folder, shuffles_of_writes
):
    table = VersionedTable(folder, "t", "utc_time")
    maintenance.merge_deliveries(table, FleetTables(spark, awkward_dir).telemetry)
    assert shuffles_of_writes == [1]
    assert_same_rows(table.read(), run_reference_query(awkward_dir, "telemetry_upsert"))


def test_initial_load_scans_input_twice_and_partitions_by_time(
    spark, awkward_dir, folder, configure, metered
):
    configure(skew.ROWS_PER_TASK_SETTING, 2000)
    table = VersionedTable(folder, "t", "utc_time")
    telemetry_df = FleetTables(spark, awkward_dir).telemetry
    metered_df, rows_read = metered(telemetry_df)
    maintenance.merge_deliveries(table, metered_df)
    assert rows_read.value == 2 * telemetry_df.count()
    assert_same_rows(table.read(), run_reference_query(awkward_dir, "telemetry_upsert"))
    partition_dirs = [Path(file).parent for file in table.read().inputFiles()]
    assert len(partition_dirs) < len(set(partition_dirs)) + skew.compute_task_count(
        spark, telemetry_df.count()
    )


def test_label_refresh_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, output_dir, stopping_before
):
    with stopping_before("labels/versions/0000000002"):
        maintenance.incremental_label_refresh(spark, awkward_dir, output_dir)
    expected = run_reference_query(awkward_dir, "incremental_label_refresh")
    assert set(expected["change"].to_pylist()) == {"new", "same", "flipped"}
    for _ in range(2):
        assert_same_rows(
            maintenance.incremental_label_refresh(spark, awkward_dir, output_dir),
            expected,
        )
    with pytest.raises(SettingsMismatch):
        maintenance.incremental_label_refresh(
            spark, awkward_dir, output_dir, cut=at("2022-07-01")
        )


def test_interrupted_label_load_blocks_next_load_until_completed(
    spark, make_fleet, output_dir, stopping_before
):
    june_dir = make_fleet(telemetry=[make_reading("2022-06-01 12:00", 100.0)])
    july_dir = make_fleet(telemetry=[make_reading("2022-07-01 12:00", 900.0)])
    with stopping_before("labels/versions"):
        maintenance.refresh_labels(spark, june_dir, output_dir, "june")
    with pytest.raises(RuntimeError, match="stopped part-way"):
        maintenance.refresh_labels(spark, july_dir, output_dir, "july")
    maintenance.refresh_labels(spark, june_dir, output_dir, "june")
    refreshed_df = maintenance.refresh_labels(spark, july_dir, output_dir, "july")
    assert collect_sorted_rows(refreshed_df, "mean_mid_day", "change") == [
        (100.0, "flipped"),
        (900.0, "new"),
    ]


def test_union_of_valid_and_quarantined_forecasts_equals_input(
    spark, awkward_dir, output_dir
):
    maintenance.forecast_quarantine(spark, awkward_dir, output_dir)
    valid_df, quarantined_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name in ("sound", "quarantine")
    )
    combined_df = valid_df.unionByName(quarantined_df.drop("reasons"))
    raw_df = FleetTables(spark, awkward_dir).forecasts
    assert combined_df.exceptAll(raw_df).union(raw_df.exceptAll(combined_df)).isEmpty()


def test_rescoring_upserts_by_key(spark, make_fleet, output_dir):
    def run_scoring(days, intercept):
        forecasts = [make_forecast(f"2022-06-0{day} 06:45", 1200) for day in days]
        models = [
            (1, "constant", intercept, []),
            (2, "retired", 0.0, [("humidity_mean", 0.0, 1.0, 1.0)]),
        ]
        return scoring.score_saved_models(
            spark, make_fleet(forecasts=forecasts, saved_models=models), output_dir
        )

    run_scoring([1, 2], -1.0)
    scores = collect_sorted_rows(
        run_scoring([2, 3], 1.0).filter("model_id = 1"), "date", "predicted"
    )
    assert scores == [
        (date(2022, 6, 2), 0.0),
        (date(2022, 6, 3), 1.0),
        (date(2022, 6, 4), 1.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/unknown_terms"), "model_id", "feature"
    ) == [(2, "humidity_mean")]


def test_run_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(session.CHECKPOINT_DIR_SETTING) in session.new_run_folder(
        spark, "job"
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.get_checkpoint_dir(cluster_session)
