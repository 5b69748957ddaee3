"""Test CSV ingestion and export. All exports used here, including the malformed ones, are synthetic."""

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from heliomark.operators import skew
from heliomark.plans import acquisition, classify, csv_ingest, labeling
from heliomark.sources import object_store
from heliomark.sources.csv_files import ExportFolder
from heliomark.sources.object_store import STORE_ENV_VAR
from heliomark.sources.outputs import SettingsMismatch
from tests import fleets
from tests.checks import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.fleets import BUSY, at

CSV_LINE_TEMPLATE = "2022-06-01 12:00:00+10:00,{},2022-06-01 02:00:00+00:00"


def test_every_quarantined_record_has_a_reason(spark, awkward_dir, output_dir):
    csv_ingest.telemetry_csv_ingest(spark, awkward_dir, output_dir)
    quarantined_rows = spark.read.parquet(f"{output_dir}/quarantine").collect()
    assert Counter(row.reason for row in quarantined_rows) == {
        "empty_file": 3,
        "missing_column": 1,
        "repeated_column": 1,
        "field_count": 2,
        "bad_time": 5,
        "bad_number": 6,
    }
    assert "5,2022-06-02 12:00:00+10:00,1" in [row.line for row in quarantined_rows]


def test_file_is_loaded_exactly_once_after_interrupted_run(
    spark, tmp_path, output_dir, stopping_before
):
    csv_dir = tmp_path / "csv"
    (csv_dir / "site_id=7").mkdir(parents=True)
    (csv_dir / "june export.csv").write_text(
        f"dates,pv,time\n{CSV_LINE_TEMPLATE.format(1)}"
    )
    assert collect_sorted_rows(
        csv_ingest.ingest_telemetry_folder(spark, csv_dir, output_dir),
        "site_id",
        "reading",
    ) == [(0, 1.0)]

    (csv_dir / "site_id=7" / "12.csv").write_text(
        f"dates,pv,time\n{CSV_LINE_TEMPLATE.format(2)}\n{CSV_LINE_TEMPLATE.format(2)}"
    )
    with stopping_before("_finished_loads"):
        csv_ingest.ingest_telemetry_folder(spark, csv_dir, output_dir)
    for _ in range(2):
        loaded_df = csv_ingest.ingest_telemetry_folder(spark, csv_dir, output_dir)
        assert collect_sorted_rows(loaded_df, "site_id", "reading") == [
            (0, 1.0),
            (7, 2.0),
            (7, 2.0),
        ]


def write_exports(csv_dir, readings_by_path):
    for path, watts in readings_by_path.items():
        (csv_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (csv_dir / path).write_text(
            f"dates,pv,time\n{CSV_LINE_TEMPLATE.format(watts)}" if watts else ""
        )
    return csv_dir


def test_files_are_loaded_or_quarantined_and_never_reread(
    spark, tmp_path, output_dir, monkeypatch
):
    initial_files = {
        "site_id=7/2022/06.csv": 1,
        "site_id=7/A.CSV": 2,
        "site_id=7/_b 5%.csv": 3,
        "empty.csv": None,
        "a.txt": 9,
    }
    csv_dir = write_exports(
        tmp_path / "csv", initial_files | {"_SUCCESS": None, "_temporary/0/part.csv": 9}
    )
    csv_ingest.ingest_telemetry_folder(spark, csv_dir, output_dir)

    opened_paths = []
    original_read = ExportFolder.read
    monkeypatch.setattr(
        ExportFolder,
        "read",
        lambda self, files_df: opened_paths.extend(
            collect_sorted_rows(files_df, "path")
        )
        or original_read(self, files_df),
    )
    write_exports(
        csv_dir, new_files := {"site_id=7/2023/06.csv": 4, "site_id=aa-bb/06.csv": 9}
    )
    loaded_df = csv_ingest.ingest_telemetry_folder(spark, csv_dir, output_dir)
    assert opened_paths == list(new_files)
    assert collect_sorted_rows(loaded_df, "site_id", "reading") == [
        (7, 1.0),
        (7, 2.0),
        (7, 3.0),
        (7, 4.0),
    ]
    assert len(set(collect_sorted_rows(loaded_df, "file_id"))) == 4
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "path", "reason"
    ) == [
        ("a.txt", "not_a_csv_file"),
        ("empty.csv", "empty_file"),
        ("site_id=aa-bb/06.csv", "site_id_not_a_number"),
    ]


def test_string_site_ids_stay_distinct_with_parallel_listing(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(object_store, "ENTRIES_PER_WALK", 1)
    watts_by_site = {"007": 1, "7": 2, "aa-bb": 3, "cc-dd": 4}
    csv_dir = write_exports(
        tmp_path / "csv",
        {
            f"site_id={site_id}/2022/06.csv": watts
            for site_id, watts in watts_by_site.items()
        },
    )
    assert (
        dict(
            collect_sorted_rows(
                csv_ingest.ingest_telemetry_folder(spark, csv_dir, output_dir),
                "site_id",
                "reading",
            )
        )
        == watts_by_site
    )


def test_scan_merges_columns_from_all_headers(spark, tmp_path, sample_dir):
    write_exports(tmp_path, {"a.csv": 1})
    (tmp_path / "b.csv").write_text(
        f",dates,pv.east,load,time\n0,{CSV_LINE_TEMPLATE.format('2.5,NaN')}"
    )
    scanned_df = csv_ingest.scan_export_folder(spark, tmp_path, "telemetry")
    assert scanned_df.dtypes[3:] == [
        ("dates", "timestamp_ntz"),
        *((name, "double") for name in ("load", "pv", "pv.east")),
    ]
    assert collect_sorted_rows(scanned_df, "pv", "`pv.east`", "load") == [
        (None, 2.5, None),
        (1.0, None, None),
    ]

    forecasts_df = csv_ingest.csv_scan(spark, sample_dir)
    expected = run_reference_query(sample_dir, "forecast_csv_ingest")
    assert {"cloudOpacity", "zenith", "Is_Holiday"} < set(forecasts_df.columns)
    assert (
        Counter(collect_sorted_rows(forecasts_df, "ghi"))
        & Counter(expected["ghi"].to_pylist())
    ).total() > 0.99 * expected.num_rows


def test_import_csv_infers_schema_from_all_values(spark, tmp_path):
    header = ",small,large,number,moment,note.1,mixed,void\n"
    (tmp_path / "a.csv").write_text(
        f'{header}0,1,1,2,2022-10-02 02:30:00.25," é, ""b""\nc ",1,\n'
    )
    (tmp_path / "b.csv").write_text(
        f"{header}0,NaN,5000000000,1e-05,2022-06-01T16:45-03:30,,2022-02-30,NaN\n"
    )
    df = csv_ingest.import_csv(spark, tmp_path)
    assert (
        " ".join(dtype for _, dtype in df.dtypes)
        == "int bigint double timestamp_ntz string string double"
    )
    assert [tuple(row) for row in df.orderBy("large").collect()] == [
        (1, 1, 2.0, at("2022-10-02 02:30:00.25"), ' é, "b"\nc ', "1", None),
        (None, 5_000_000_000, 1e-05, at("2022-06-01 20:15"), None, "2022-02-30", None),
    ]
    (tmp_path / "c.csv").write_text(
        f"{header.replace('small,large', 'large,small')}0,1,1,1,,,,\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        csv_ingest.import_csv(spark, tmp_path)


def test_import_csv_evaluates_timestamp_regex_once_and_widens_integers_on_overflow(
    spark, tmp_path, capsys
):
    utc_by_text = {
        "2022-06-01": "2022-06-01 00:00",
        "2022-06-01T06:45Z": "2022-06-01 06:45",
        "2022-06-01 16:45:01.5+10": "2022-06-01 06:45:01.5",
        "2022-06-01 16:45:00+0930": "2022-06-01 07:15",
        "2022-06-01 06:45:00-00:45": "2022-06-01 07:30",
    }
    other_fields = f"{-(2**31)},{2**31 - 1},{2**31},{-(2**31) - 1},{2**63},2022-06-01+10:00,2022-06-01 06:45+24:00"
    (tmp_path / "a.csv").write_text(
        "moment,a,b,c,d,e,f,g\n"
        + "".join(f"{text},{other_fields}\n" for text in utc_by_text)
    )
    df = csv_ingest.import_csv(spark, tmp_path)
    assert (
        " ".join(dtype for _, dtype in df.dtypes)
        == "timestamp_ntz int int bigint bigint string string string"
    )
    assert collect_sorted_rows(df, "moment") == list(map(at, utc_by_text.values()))
    df.explain()
    assert len(re.findall("RLIKE|regexp_extract", capsys.readouterr().out)) == 1


def test_import_csv_extracts_local_time_once_for_any_utc_offset(
    spark, tmp_path, capsys
):
    local_times = ["2022-06-01 06:45", "2022-10-02T02:30:07", "2024-02-29 23:59:59.25"]
    offsets = [
        "",
        "Z",
        *(
            sign + digits
            for sign in "+-"
            for digits in ("03", "0930", "00:45", "23:59")
        ),
    ]
    texts = [
        "2022-06-01",
        *(local_time + offset for local_time in local_times for offset in offsets),
    ]
    (tmp_path / "a.csv").write_text("\n".join(["moment", *texts]))
    df = csv_ingest.import_csv(spark, tmp_path)
    expected_utc = (
        timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
        for timestamp in map(at, texts)
    )
    assert collect_sorted_rows(df, "moment") == sorted(expected_utc)
    df.explain()
    assert sorted(re.findall(r", ([-+Z]), [13]\)", capsys.readouterr().out)) == [
        "+",
        "-",
        "Z",
    ]


def test_import_csv_preserves_duplicates_and_null_or_invalid_timestamps(
    spark, tmp_path
):
    # Synthetic timestamps that match the format but have an out-of-range day, hour or month.
    invalid_timestamps = [
        "2022-02-30 06:45+10:00",
        "2022-06-01 25:00-03",
        "2022-13-01T06:45Z",
    ]
    lines = [
        ",".join([timestamp, *invalid_timestamps])
        for timestamp in ("", "NaN", "2022-06-01 06:45-03", "2022-06-01 06:45-03")
    ]
    (tmp_path / "a.csv").write_text("\n".join(["moment,a,b,c", *lines]))
    df = csv_ingest.import_csv(spark, tmp_path)
    assert (
        collect_sorted_rows(df, *df.columns)
        == [(None, *invalid_timestamps)] * 2
        + [(at("2022-06-01 09:45"), *invalid_timestamps)] * 2
    )


def test_object_store_writes_by_bucket_and_key_and_prevents_path_traversal(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv(STORE_ENV_VAR, str(tmp_path / "the store"))
    csv_ingest.object_store_csv_audit(spark, awkward_dir)
    bucket_dir = tmp_path / "the store" / "telemetry" / "made-up-bucket"
    assert (bucket_dir / "exports" / "5.csv").read_text() == "dates,pv_1,time\n"
    (sanitized_path,) = tmp_path.rglob("up.csv.gz")
    assert sanitized_path.is_relative_to(bucket_dir)


def test_export_is_partitioned_by_site_and_overwritten_on_rerun(
    spark, awkward_dir, output_dir
):
    acquisition.export_site_telemetry(
        spark, awkward_dir, output_dir, site_ids=[-1, BUSY]
    )
    exported_df = acquisition.export_site_telemetry(
        spark,
        awkward_dir,
        output_dir,
        site_ids=[BUSY],
        start=at("2022-06-01"),
        end=at("2022-06-02"),
    )
    assert {
        (site_id, time.day)
        for site_id, time in collect_sorted_rows(exported_df, "site_id", "utc_time")
    } == {(BUSY, 1)}
    (file,) = Path(output_dir).glob("readings/*/*.csv")
    assert file.parent.name == f"site_id={BUSY}"
    assert file.read_text().startswith(
        "dates,pv_1,pv_2,shed_pv,pv_3_nc,load_1,grid_1,battery_soc,time\n2022-06-01 10:"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/sites"), "config_json"
    ) == ['{"panels": 12}']


def test_export_includes_duplicates_in_mean_and_skips_null_site_or_time(
    spark, make_fleet
):
    assert acquisition.export_site_telemetry(spark, make_fleet(sites=[(1,)])).isEmpty()
    low, high, nan_reading = (
        fleets.make_reading("2022-06-01 12:01", watts)
        for watts in (1.0, 4.0, fleets.NAN)
    )
    readings = [
        low,
        low,
        high,
        nan_reading,
        low | {"site_id": None},
        low | {"utc_time": None},
        nan_reading | {"site_id": 2},
    ]
    exported_df = acquisition.export_site_telemetry(
        spark, make_fleet(sites=[(1,), (2,), (None,)], telemetry=readings)
    )
    noon = "2022-06-01 12:00:00+10:00"
    assert collect_sorted_rows(exported_df, "site_id", "dates", "pv_1") == [
        (1, noon, 2.0),
        (2, noon, None),
    ]


@pytest.mark.parametrize("site_ids", [[1, 2], ["aa-bb", "cc"]])
def test_each_exported_file_is_sorted_by_time(
    spark, tmp_path, output_dir, configure, site_ids
):
    configure(skew.ROWS_PER_TASK_SETTING, 150)
    timestamps = [str(at("2022-06-03") - 5 * n * fleets.MINUTE) for n in range(200)]
    readings = [
        fleets.make_reading(timestamp, 1.0, site_id)
        for timestamp in timestamps
        for site_id in site_ids
    ]
    fleets.append_table_file(
        tmp_path, "telemetry", readings, site_id=pa.array(site_ids).type
    )
    fleets.append_table_file(
        tmp_path,
        "sites",
        [(site_id,) for site_id in site_ids],
        site_id=pa.array(site_ids).type,
    )
    assert acquisition.export_site_telemetry(
        spark, tmp_path, output_dir
    ).count() == len(readings)
    files = list(Path(output_dir).glob("readings/*/*.csv"))
    assert len(files) == 4
    for file in files:
        times = [line.rpartition(",")[2] for line in file.read_text().splitlines()[1:]]
        assert times == sorted(times)


def test_interrupted_backfill_resumes_and_classifier_reads_both_exports(
    spark, awkward_dir, tmp_path, stopping_before
):
    backfill_dir = tmp_path / "backfill"
    export_dir = tmp_path / "export"
    with stopping_before("_finished_loads/1"):
        acquisition.forecast_backfill(
            spark, awkward_dir, backfill_dir, days_per_load=70
        )
    committed_files = set(backfill_dir.glob("forecasts/load=0/*/*.csv"))
    expected = run_reference_query(awkward_dir, "forecast_backfill")
    for _ in range(2):
        assert_same_rows(
            acquisition.forecast_backfill(
                spark, awkward_dir, backfill_dir, days_per_load=500
            ),
            expected,
        )
    assert committed_files and committed_files == set(
        backfill_dir.glob("forecasts/load=0/*/*.csv")
    )
    with pytest.raises(SettingsMismatch):
        acquisition.forecast_backfill(
            spark, awkward_dir, backfill_dir, horizon_hours=24
        )

    acquisition.export_site_telemetry(spark, awkward_dir, export_dir)
    csv_dirs = export_dir / "readings", backfill_dir / "forecasts"
    predictions = classify.classify_csv_folders(spark, *csv_dirs, tmp_path / "out")
    assert predictions.filter("probability IS NOT NULL").count() > 100
    for kind in ("telemetry", "forecast"):
        assert spark.read.parquet(
            str(tmp_path / "out" / f"{kind}_quarantine")
        ).isEmpty()
    ingested_df = csv_ingest.ingest_forecast_folder(
        spark, csv_dirs[1], tmp_path / "ingest", fractional_seconds=True
    )
    assert ingested_df.count() == expected.num_rows

    date_labels = labeling.label_by_temperature_date(spark, awkward_dir).filter(
        f"site_id = {BUSY}"
    )
    date_predictions = classify.classify_csv_folders(
        spark, *csv_dirs, labeler="date", temperature_dir=awkward_dir
    )
    assert set(
        collect_sorted_rows(
            date_predictions.join(date_labels, ["site_id", "date"]),
            "actual",
            "pv_labeled",
        )
    ) == {(0.0, "0"), (1.0, "1")}
    assert set(
        collect_sorted_rows(
            classify.classify_csv_folders(spark, *csv_dirs, peak_fraction=-1.0),
            "actual",
        )
    ) == {1.0}
