"""Small solar fleet datasets for tests. All sites, readings, forecasts and malformed files are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from heliomark.operators.temperatures import MONTH_START_DATES
from heliomark.schemas import CHANNELS, MEASURES, SUN_ANGLES

NAN = math.nan
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)

ID = pa.int64()
TIME = pa.timestamp("us")
TEXT = pa.string()
NUMBER = pa.float64()
FILE_COLUMNS = {
    "file_id": ID,
    "site_id": ID,
    "bucket_name": TEXT,
    "object_key": TEXT,
    "modified_at": TIME,
    "csv_text": TEXT,
}
MODEL_TERM_TYPE = pa.struct(
    {"feature": TEXT, "center": NUMBER, "spread": NUMBER, "weight": NUMBER}
)
COLUMNS = {
    "sites": {"site_id": ID, "region_code": TEXT, "postcode": TEXT, "time_zone": TEXT}
    | {
        "latitude": NUMBER,
        "longitude": NUMBER,
        "capacity_w": NUMBER,
        "config_json": TEXT,
    },
    "telemetry": {"site_id": ID, "utc_time": TIME, "dates": TIME}
    | dict.fromkeys(CHANNELS, NUMBER)
    | {"received_at": TIME},
    "forecasts": {"site_id": ID, "issue_time": TIME, "forecasttimeoffset": pa.int32()}
    | dict.fromkeys([*MEASURES, *SUN_ANGLES], NUMBER)
    | {
        "postcode": TEXT,
        "provider_site_id": TEXT,
        "periodtype": TEXT,
        "received_at": TIME,
    },
    "telemetry_files": FILE_COLUMNS,
    "forecast_files": FILE_COLUMNS,
    "observations": {"site_id": ID, "obs_date": pa.date32(), "temperature": NUMBER},
    "temperature_lists": {"site_id": ID}
    | dict.fromkeys(MONTH_START_DATES, pa.list_(NUMBER)),
    "telemetry_requests": {
        "request_id": ID,
        "site_id": ID,
        "start_time": TIME,
        "end_time": TIME,
    },
    "forecast_requests": {
        "request_id": ID,
        "site_id": ID,
        "anchor_time": TIME,
        "horizon_hours": pa.int32(),
    },
    "holidays": {
        "region_code": TEXT,
        "holiday_date": pa.date32(),
        "holiday_name": TEXT,
    },
    "saved_models": {
        "model_id": ID,
        "model_name": TEXT,
        "intercept": NUMBER,
        "terms": pa.list_(MODEL_TERM_TYPE),
    },
}


def as_table(table_name, rows, **type_overrides):
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(COLUMNS[table_name], row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema(COLUMNS[table_name] | type_overrides)
    )


def make_dataframe(spark, table_name, rows):
    """Return `as_table` as a DataFrame, using TIMESTAMP_NTZ to match the stored tables."""
    table = as_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def append_table_file(base_dir, table_name, rows, **type_overrides):
    """Atomically add a Parquet file to a table directory, so a running stream never reads a partial file."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".draft"
    pq.write_table(as_table(table_name, rows, **type_overrides), temp_path)
    temp_path.rename(part_path)


def write(base_dir, **tables):
    """Write every table as Parquet. Omitted tables are empty, and large tables are split into three files."""
    for table_name in COLUMNS:
        rows = tables.get(table_name, [])
        n_files = 3 if len(rows) > 1000 else 1
        for part in range(n_files):
            append_table_file(base_dir, table_name, rows[part::n_files])
    return str(base_dir)


def at(text):
    return datetime.fromisoformat(text)


def make_reading(local_time, watts, site_id=1, **overrides):
    """Build a complete reading at a UTC+10 local time, received one minute after its event time."""
    utc_time = at(local_time) - 10 * HOUR
    row = {
        "site_id": site_id,
        "utc_time": utc_time,
        "dates": at(local_time),
        "received_at": utc_time + MINUTE,
    }
    return row | {"pv_1": watts, "pv_2": 0.0, "shed_pv": 0.0} | overrides


def make_forecast(issue_time, lead_minutes, value=1.0, site_id=1, **overrides):
    """Build a forecast with every measure set to `value`, received at its issue time."""
    row = {
        "site_id": site_id,
        "issue_time": at(issue_time),
        "forecasttimeoffset": lead_minutes,
        "received_at": at(issue_time),
    }
    return row | dict.fromkeys([*MEASURES, *SUN_ANGLES], value) | overrides


def make_export(file_id, text, site_id=1, object_key=None):
    return (
        file_id,
        site_id,
        "made-up-bucket",
        object_key or f"exports/{file_id}.csv",
        at("2022-07-01"),
        text,
    )


BUSY, DEAD, UNLISTED = 2**40, 5, 9

SITES = [
    (
        BUSY,
        "VIC",
        "0800",
        "Australia/Melbourne",
        -37.8,
        145.0,
        5000.0,
        '{"panels": 12}',
    ),
    (-1, " vic ", " 0800 ", "Australia/Adelaide", -34.9, 138.6, 4000.0, '{"cut off'),
    (2, "", "800", "America/Los_Angeles", 34.0, -118.2, 3000.0),
    (3, None, "", "australia/perth", NAN, 115.9, NAN),
    (4, "NSW", "0800", "+10:00", -33.9, None, 0.0),
    (DEAD, "nsw", "0800", None, -33.9, 151.2, 2000.0),
    (6, "QLD", None, "Australia/Brisbane", -27.5, 153.0, None),
]

# Each site's actual time zone and its reporting periods as (start date, number of days). Together they
# span both ends of the labeled date range, both DST transitions, and the boundary between two loads.
REPORTING_PERIODS = {
    BUSY: (
        "Australia/Melbourne",
        [("2022-05-29", 100), ("2022-09-29", 6), ("2023-03-31", 4), ("2023-08-27", 5)],
    ),
    -1: ("Australia/Adelaide", [("2022-07-15", 30), ("2022-09-30", 4)]),
    2: ("America/Los_Angeles", [("2022-02-10", 4), ("2022-11-04", 4)]),
    3: ("Australia/Perth", [("2022-07-20", 20)]),
    4: ("Australia/Sydney", [("2022-07-20", 16)]),
    DEAD: ("Australia/Sydney", [("2022-07-25", 12)]),
    UNLISTED: ("Australia/Melbourne", [("2022-07-30", 1)]),
}


def _maybe_inject_anomaly(rng, normal_value, *anomalies, rate=0.03):
    return rng.choice(anomalies) if rng.random() < rate else normal_value


def _get_local_time_and_sun_height(utc_time, time_zone):
    """Return the local time for a UTC timestamp and the sun height at that time, scaled from 0 to 1."""
    local_time = (
        utc_time.replace(tzinfo=UTC)
        .astimezone(ZoneInfo(time_zone))
        .replace(tzinfo=None)
    )
    return local_time, max(
        0.0, math.sin((local_time.hour + local_time.minute / 60 - 6) / 13 * math.pi)
    )


def _generate_daily_readings(rng, site_id, time_zone, day, get_clearness):
    backlog_times = [day + 2 * DAY, day + 20 * DAY]
    for hour in range(24):
        offsets = (
            [0, 299.999999, 300, rng.uniform(0, 3600)]
            if site_id == BUSY and hour % 5 == 0
            else [0]
        )
        for seconds in offsets if rng.random() > 0.03 else []:
            utc_time = day + hour * HOUR + timedelta(seconds=seconds)
            local_time, sun_height = _get_local_time_and_sun_height(utc_time, time_zone)
            watts = (
                0.0
                if site_id == DEAD
                else 3000
                * sun_height
                * get_clearness(local_time)
                * rng.uniform(0.7, 1.3)
            )
            row = {
                "site_id": site_id,
                "utc_time": utc_time,
                "dates": _maybe_inject_anomaly(
                    rng,
                    local_time,
                    None,
                    utc_time,
                    local_time - HOUR,
                    local_time - timedelta(seconds=1.5),
                ),
                "pv_1": _maybe_inject_anomaly(
                    rng, watts, None, NAN, *([-4.0, 60.0] if site_id != DEAD else [])
                ),
                "pv_2": _maybe_inject_anomaly(rng, watts / 3, None, rate=0.01),
                "shed_pv": _maybe_inject_anomaly(
                    rng, 0.0, 9e4 if site_id == 4 else NAN, rate=0.01
                ),
                "pv_3_nc": rng.choice([None, NAN, 7.0]),
                "load_1": _maybe_inject_anomaly(rng, rng.uniform(1e-5, 900), None, NAN),
                "received_at": _maybe_inject_anomaly(
                    rng, utc_time + MINUTE, utc_time + HOUR, *backlog_times, rate=0.1
                ),
            }
            yield from [row] * _maybe_inject_anomaly(rng, 1, 2, 3)
            if rng.random() < 0.04:
                yield row | {
                    "pv_1": rng.choice([None, watts / 2]),
                    "received_at": row["received_at"] + 9 * HOUR,
                }


def _generate_daily_forecasts(rng, site_id, time_zone, day, get_clearness):
    scheduled_time = day + timedelta(hours=6, minutes=45)
    cutoff = scheduled_time + 5 * MINUTE
    extra_issue_times = [
        scheduled_time - MICROSECOND,
        cutoff - MICROSECOND,
        cutoff,
        scheduled_time - 3 * HOUR,
        day - 2 * MINUTE,
    ]
    for issue_time in [
        *_maybe_inject_anomaly(rng, [scheduled_time], [], rate=0.15),
        rng.choice(extra_issue_times),
    ]:
        lead_times = [
            *range(10, 1446, 90),
            *rng.sample([None, -5, 0, 9, 12, 965, 966, 1445, 1446, 1630, 2400], 5),
        ]
        for lead_minutes in _maybe_inject_anomaly(
            rng, lead_times, lead_times[:2], rate=0.06
        ):
            local_time, sun_height = _get_local_time_and_sun_height(
                issue_time + (lead_minutes or 0) * MINUTE, time_zone
            )
            clearness = get_clearness(local_time) * rng.uniform(0.6, 1.4)
            ghi = round(900 * sun_height * clearness, 1)
            dni = round(700 * sun_height * clearness**2, 1)
            measures = {
                "air_temp": 8 + 9 * clearness + 5 * sun_height,
                "cloud_opacity": 100 - 75 * clearness,
                "dhi": ghi * rng.uniform(0.2, 0.4),
                "dni": dni,
                "dni10": dni * 0.7,
                "dni90": dni * rng.uniform(0.98, 1.5),
                "ebh": ghi * rng.uniform(0.5, 0.7),
                "ghi": ghi,
                "ghi10": ghi * rng.uniform(0.6, 1),
                "ghi90": ghi + 9,
            }
            row = make_forecast(
                issue_time.isoformat(),
                lead_minutes,
                site_id=site_id,
                periodtype="PT90M",
            )
            row |= {
                name: _maybe_inject_anomaly(rng, value, None, NAN, -1.0, rate=0.01)
                for name, value in measures.items()
            }
            row["received_at"] += _maybe_inject_anomaly(
                rng, MINUTE, 5 * HOUR + 15 * MINUTE, 3 * DAY, rate=0.1
            )
            yield from [row] * _maybe_inject_anomaly(rng, 1, 2)
            if rng.random() < 0.03:
                yield row | {
                    "ghi": rng.choice([NAN, ghi + 5]),
                    "received_at": row["received_at"] + HOUR,
                }


def _make_telemetry_exports():
    def format_lines(template, days=3):
        timestamps = [at("2022-06-01") + hour * HOUR for hour in range(0, 24 * days, 3)]
        return [
            template.format(
                n=n,
                local=f"{timestamp + 10 * HOUR}+10:00",
                utc=f"{timestamp}+00:00",
                watts=37.5 * (n * n % 23),
            )
            for n, timestamp in enumerate(timestamps)
        ]

    line_template = ",".join(
        ["0", "2022-06-02 12:00:00+10:00", "{}", "1", "2022-06-01 22:30:00-03:30"]
    )
    edge_case_lines = [
        line_template.format(number)
        for number in (
            "1e-05",
            "-3",
            "",
            "NaN",
            "nan",
            " 1",
            "1.",
            ".5",
            "+1",
            "1d",
            "1,2",
        )
    ]
    edge_case_lines += [
        "1,2022-02-30 12:00:00+10:00,1,1,2022-06-02 02:00:00+00:00",
        "2,2022-06-02 12:00:00+10:00,1,1,2022-06-02 24:00:00+00:00",
        "3,2022-06-02 12:00:00,1,1,2022-06-02 02:00:00+00:00",
        "4,2022-06-02 12:00:00+10:00,1,1,",
        "5,2022-06-02 12:00:00+10:00,1",
        "",
        ",dates,pv.east,pv café,time",
    ]
    csv_texts = [
        "\n".join(
            [
                ",dates,pv.east,pv café,time",
                *format_lines("{n},{local},{watts},2,{utc}"),
                *edge_case_lines,
            ]
        ),
        "\r\n".join(
            [
                "\ufeff",
                "time,PV_limit,a_nc_pv,pv2_NC,dates",
                *format_lines("{utc},5,,{watts},{local}"),
                "",
            ]
        ),
        "\n".join(["dates,load,time", *format_lines("{local},{watts},{utc}", days=1)]),
        "\n".join(["dates,pv_1,pv_1,time", *format_lines("{local},1,2,{utc}", days=1)]),
        "\n".join(["Dates,pv_1,time", *format_lines("{local},1,{utc}", days=1)]),
        "dates,pv_1,time\n",
        "\n\r\n",
        "",
        None,
    ]
    object_keys = ["_hidden/a b%20.csv", "../up.csv.gz", "x//[y]*.csv"]
    return [
        make_export(
            n, text, 20 + n % 2, object_keys[n] if n < len(object_keys) else None
        )
        for n, text in enumerate(csv_texts)
    ]


def _make_forecast_exports():
    header = [
        "",
        "time",
        *(name.replace("cloud_opacity", "cloudOpacity") for name in MEASURES),
        "note",
    ]
    rows = [
        [
            str(n),
            f"{at('2022-06-01') + 4 * n * HOUR}+00:00",
            *(str(n * (k + 3) % 17) for k in range(10)),
            "any words",
        ]
        for n in range(20)
    ]
    rows += [[*rows[0][:2], text, *rows[0][3:]] for text in ("", "NaN", "n/a")]

    def to_csv(table):
        return "\n".join(",".join(row) for row in table)

    return [
        make_export(0, to_csv([header, *rows, header]), 20),
        make_export(1, to_csv(row[::-1] for row in [header, *rows]), 21),
        make_export(3, to_csv(row[:-2] for row in [header, *rows]), 21),
        make_export(4, None, 21),
    ]


def make_edge_case_fleet():
    """Build a fleet covering every data quality issue the tables can have, plus many exact boundary values."""
    rng = random.Random(7)
    telemetry, forecasts, observations = [], [], []
    for site_id, (time_zone, periods) in REPORTING_PERIODS.items():

        def get_clearness(local_time, site_id=site_id):
            return random.Random(f"{site_id} {local_time.date()}").uniform(0.15, 1)

        for day in (
            at(start_date) + n * DAY
            for start_date, n_days in periods
            for n in range(n_days)
        ):
            telemetry += _generate_daily_readings(
                rng, site_id, time_zone, day, get_clearness
            )
            forecasts += _generate_daily_forecasts(
                rng, site_id, time_zone, day, get_clearness
            )
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                temperature = _maybe_inject_anomaly(
                    rng,
                    round(12 + 10 * get_clearness(day), 1),
                    None,
                    NAN,
                    -2.0,
                    rate=0.1,
                )
                observations.append(
                    (site_id, _maybe_inject_anomaly(rng, day.date(), None), temperature)
                )
    # Add a late spike that reclassifies earlier days as low, and a hot key whose duplicates are a third of all rows.
    telemetry.append(make_reading("2022-10-01 09:30", 6000.0, -1))
    telemetry += [make_reading("2022-07-01 12:34:56", 812.0, BUSY)] * (
        len(telemetry) // 2
    )

    return {
        "sites": SITES,
        "telemetry": telemetry,
        "forecasts": forecasts,
        "observations": observations,
        "telemetry_files": _make_telemetry_exports(),
        "forecast_files": _make_forecast_exports(),
        "temperature_lists": [
            (
                BUSY,
                *(
                    [round(rng.uniform(9, 19), 1) for _ in range(length)]
                    for length in (30, 30, 33, 5, 0, 31)
                ),
            ),
            (-1, None, [11.0, None, NAN, 14.0], []),
            (3, None, None, None),
            (DEAD, [0.1] * 31, [0.1] * 31, [0.1] * 31),
        ],
        "telemetry_requests": [
            *[(1, BUSY, at("2022-06-03 05:00"), at("2022-06-05 05:05"))] * 2,
            (2, 2, None, None),
            (3, UNLISTED, at("0001-01-01"), at("9999-12-31")),
            (4, BUSY, at("2022-06-04 10:00"), at("2022-06-04 09:00")),
            (5, BUSY, at("2022-06-04 10:00"), at("2022-06-04 10:00")),
            (6, None, None, None),
            (7, BUSY, at("2022-06-04"), at("2022-06-06")),
            (8, 6, None, None),
        ],
        "forecast_requests": [
            *(
                (
                    n,
                    BUSY,
                    at("2022-06-01 07:00") + n * DAY,
                    [None, 16, 0, -3, 2**31 - 1][n % 5],
                )
                for n in range(30)
            ),
            *(
                (100 + n // 2, BUSY, at("2022-06-01 00:11") + n // 2 * DAY, 6)
                for n in range(60)
            ),
            *(
                (200 + n, -1, at("2022-07-15 07:03:30") + n * DAY, 48)
                for n in range(20)
            ),
            (300, None, at("2022-06-01 07:00"), 6),
            (301, BUSY, None, 6),
        ],
        "holidays": [
            *[("VIC", date(2022, 7, 23), "Made-up Day")] * 2,
            ("vic ", date(2022, 7, 23), "Another Made-up Day"),
            ("NSW", date(2022, 7, 27)),
            ("", date(2022, 11, 5)),
            (None, date(2022, 7, 26)),
            ("UNKNOWN", date(2022, 7, 30)),
            ("VIC", None),
        ],
        "saved_models": [
            (
                1,
                "sun",
                0.2,
                [
                    ("ghi_mean_mid", 450, 200, 1.1),
                    ("ghi_mean_mid", 0, 0, 1e-4),
                    ("cos_doy", 0, 1, 1),
                ],
            ),
            (2, "no terms", 0.0, []),
            (
                3,
                "unknown feature",
                0.1,
                [("ghi_max", 1.0, 1.0, 0.0), ("GHI_MAX", 1.0, 1.0, 1.0)],
            ),
            (4, "null term", 0.1, [None]),
            (5, "missing weight", 0.1, [("ghi_max", 1.0, 1.0, NAN)]),
            (6, "missing spread", 0.1, [("ghi_max", 1.0, None, 1.0)]),
            (7, "saturated", -3.0, [("air_temp_max", 18.0, -1e-3, -5.0)]),
        ],
    }
