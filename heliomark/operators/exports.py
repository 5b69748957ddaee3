"""Parse CSV exports whose schema varies from file to file.

An export is comma-separated and unquoted, with LF or CRLF line endings and a header row. A
leading byte-order mark and empty lines are ignored; values are not trimmed and matching is
case-sensitive. Each header is converted to field positions and a regex that validates the
file's lines, so parsing needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.functions.times import parse_utc, parse_wall_clock
from heliomark.operators.telemetry import is_pv_channel
from heliomark.schemas import MEASURES, SchemaError

DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"
NULL_VALUES = ("", "NaN")

# Maps table column names to export header names, where they differ.
FORECAST_HEADERS = {
    "valid_time": "time",
    "cloud_opacity": "cloudOpacity",
    "day_sin": "Day_sin",
    "day_cos": "Day_cos",
    "is_holiday": "Is_Holiday",
}

FILE_KEY = ["file_id", "site_id"]
EMPTY_FILE = "empty_file"

# Maximum number of value columns that `to_wide_table` produces.
MAX_COLUMNS = 2000


@dataclass(frozen=True)
class ExportLayout:
    """The expected schema of an export type, in addition to the UTC `time` column.

    `numbers` lists the numeric columns; `None` selects every named non-timestamp column. With
    `solar_only`, all are validated but only the PV channels are read, and at least one is required.
    `fractions` allows fractional seconds in timestamps, which can occur in the forecast backfill.
    """

    numbers: tuple[str, ...] | None = None
    has_wall_clock: bool = False
    solar_only: bool = False
    fractions: bool = False

    @property
    def times(self) -> tuple[str, ...]:
        return ("time", "dates") if self.has_wall_clock else ("time",)


TELEMETRY_LAYOUT = ExportLayout(has_wall_clock=True)
GENERATION_LAYOUT = ExportLayout(has_wall_clock=True, solar_only=True)
FORECAST_LAYOUT = ExportLayout(
    numbers=tuple(FORECAST_HEADERS.get(measure, measure) for measure in MEASURES)
)


def _with_lines(exports: DataFrame) -> DataFrame:
    text = F.col("csv_text")
    without_bom = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)
    return (
        exports.withColumn("lines", F.array_remove(F.split(without_bom, "\r?\n"), ""))
        .withColumn("header", F.split(F.get("lines", 0), ","))
        .drop("csv_text")
    )


def _file_reject_reason(layout: ExportLayout) -> Column:
    header = F.col("header")
    required = F.lit([*layout.times, *(layout.numbers or ())])
    reason = (
        F.when(header.isNull(), EMPTY_FILE)
        .when(F.size(F.array_except(required, header)) > 0, "missing_column")
        .when(F.size(F.array_distinct(header)) < F.size(header), "repeated_column")
    )
    return (
        reason.when(~F.exists(header, is_pv_channel), "no_pv_channel")
        if layout.solar_only
        else reason
    )


def _line_pattern(numeric_columns: Column) -> Column:
    """Build a regex matching lines that have a number or a null marker in each of `numeric_columns`."""
    number_pattern = f"(?:{DECIMAL_PATTERN}|{'|'.join(NULL_VALUES)})"
    field_patterns = F.transform(
        "header",
        lambda name: F.when(
            F.array_contains(numeric_columns, name), number_pattern
        ).otherwise("[^,]*+"),
    )
    return F.concat(F.lit(r"\A"), F.array_join(field_patterns, ","), F.lit(r"\z"))


def parse_exports(exports: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse exports into one row per data line; a file with no data lines yields one row with a null `line_no`.

    If `exports` has a `path_problem` column, it takes precedence over header validation. All input
    columns except `path_problem` and `csv_text` are passed through, and these are added:

    * `file_problem`, `line_problem`: the reject reason for the file or line; null if it is valid.
    * `line_no`, `line`: the 1-based data line number, and the raw text if the line is invalid.
    * `utc_time`, `dates`: the line's timestamps; `dates` is the wall-clock time as written.
    * `names`, `numbers`: the numeric column names and values of a valid line, null where missing.
    """
    keys = [
        name for name in exports.columns if name not in ("csv_text", "path_problem")
    ]
    path_reject_reason = (
        F.col("path_problem") if "path_problem" in exports.columns else F.lit(None)
    )
    header, fields = F.col("header"), F.col("fields")
    numeric_columns = (
        F.lit(list(layout.numbers))
        if layout.numbers
        else F.array_except(header, F.lit(["", *layout.times]))
    )
    names = (
        F.filter(numeric_columns, is_pv_channel)
        if layout.solar_only
        else numeric_columns
    )

    def get_field_index(name: Column | str) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    def parse_number_at(index: Column) -> Column:
        text = F.get(fields, index)
        return F.when(~text.isin(*NULL_VALUES), text.try_cast("double"))

    files = _with_lines(exports).select(
        *keys,
        F.coalesce(path_reject_reason, _file_reject_reason(layout)).alias(
            "file_problem"
        ),
        _line_pattern(numeric_columns).alias("pattern"),
        F.size(header).alias("width"),
        names.alias("names"),
        F.transform(names, get_field_index).alias("numbers_at"),
        get_field_index("time").alias("time_at"),
        get_field_index("dates").alias("dates_at"),
        F.slice("lines", 2, F.array_size("lines")).alias("body"),
    )
    wall_clock = (
        parse_wall_clock(F.get(fields, "dates_at"), layout.fractions)
        if layout.has_wall_clock
        else F.lit(None)
    )
    utc_time = parse_utc(F.get(fields, "time_at"), layout.fractions)
    lines = (
        files.select("*", F.posexplode_outer("body").alias("index", "line"))
        .withColumn("fields", F.split("line", ","))
        .withColumns({"utc_time": utc_time, "dates": wall_clock.cast("timestamp_ntz")})
    )
    line_reject_reason = (
        F.when(fields.isNull(), None)
        .when(F.size(fields) != F.col("width"), "field_count")
        .when(
            F.col("utc_time").isNull()
            | (F.col("dates").isNull() & layout.has_wall_clock),
            "bad_time",
        )
        # Unlike `rlike`, `regexp_instr` reuses the compiled pattern while consecutive rows share it.
        .when(F.regexp_instr("line", F.col("pattern")) == 0, "bad_number")
    )
    parse_result = F.struct(
        "file_problem", line_reject_reason.alias("line_problem"), "utc_time", "dates"
    )
    # The `inline` generator blocks predicate pushdown, which would make downstream filters parse the text again.
    validated = lines.select(
        *keys,
        "index",
        "line",
        "names",
        "numbers_at",
        fields,
        F.inline(F.array(parse_result)),
    )
    is_invalid = F.col("line_problem").isNotNull()
    return validated.select(
        *keys,
        "file_problem",
        "line_problem",
        (F.col("index") + 1).alias("line_no"),
        F.when(is_invalid, F.col("line")).alias("line"),
        "utc_time",
        "dates",
        "names",
        F.when(~is_invalid, F.transform("numbers_at", parse_number_at)).alias(
            "numbers"
        ),
    )


def is_valid_line() -> Column:
    """Return whether a row from `parse_exports` is a valid line of a valid file."""
    return (
        F.col("line_no").isNotNull()
        & F.col("file_problem").isNull()
        & F.col("line_problem").isNull()
    )


def get_rejected_records(lines: DataFrame) -> DataFrame:
    """Return the rejects from `parse_exports` with a `reason`: one row per invalid line or invalid file.

    File-level rejects have a null `line_no` and `line`.
    """
    is_invalid_file = F.col("file_problem").isNotNull()
    is_first_row = F.coalesce("line_no", F.lit(1)) == 1
    return lines.filter(
        F.when(is_invalid_file, is_first_row).otherwise(
            F.col("line_problem").isNotNull()
        )
    ).select(
        *FILE_KEY,
        "path",
        F.coalesce("file_problem", "line_problem").alias("reason"),
        *(
            F.when(~is_invalid_file, F.col(name)).alias(name)
            for name in ("line_no", "line")
        ),
    )


def channel_readings(lines: DataFrame) -> DataFrame:
    """Unpivot parsed telemetry into one row per valid line and channel."""
    readings = F.arrays_zip(
        F.col("names").alias("channel"), F.col("numbers").alias("reading")
    )
    return lines.filter(is_valid_line()).select(
        *FILE_KEY, "utc_time", "dates", F.inline(readings)
    )


def to_wide_table(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Pivot valid lines to wide format, using the union of the numeric columns of all valid files.

    `lines` should be parsed and checkpointed. Columns missing from a line's source file are null.
    """
    valid_files = lines.filter(
        F.col("file_problem").isNull() & (F.coalesce("line_no", F.lit(1)) == 1)
    )
    names = sorted(
        name
        for (name,) in valid_files.select(F.explode("names"))
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(names) > MAX_COLUMNS:
        raise SchemaError(
            f"the files have over {MAX_COLUMNS} column names; ingest them as rows instead"
        )
    return (
        lines.filter(is_valid_line())
        .withColumn("value_of", F.map_from_arrays("names", "numbers"))
        .select(
            *FILE_KEY,
            "utc_time",
            *(["dates"] if layout.has_wall_clock else []),
            *(F.try_element_at("value_of", F.lit(name)).alias(name) for name in names),
        )
    )


def generation_readings(lines: DataFrame) -> DataFrame:
    """Sum the PV channels of valid `GENERATION_LAYOUT` lines into `pv_all`, dropping lines with a null channel."""
    total = F.aggregate("numbers", F.lit(0.0), lambda acc, x: acc + x)
    readings = lines.filter(is_valid_line()).select(
        "site_id", "utc_time", "dates", total.alias("pv_all")
    )
    return readings.filter(F.col("pv_all").isNotNull())


def forecast_rows(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid line of parsed forecasts."""
    return lines.filter(is_valid_line()).select(
        *FILE_KEY,
        F.col("utc_time").alias("valid_time"),
        *(
            F.col("numbers")[index].alias(measure)
            for index, measure in enumerate(MEASURES)
        ),
    )


def summarize_files(exports: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return each export's status (`ok`, `empty` or `bad_header`), line counts and time range."""
    keys = [name for name in exports.columns if name != "csv_text"]
    reject_reason = F.col("file_problem")
    status = (
        F.when(reject_reason.isNull(), "ok")
        .when(reject_reason == EMPTY_FILE, "empty")
        .otherwise("bad_header")
    )
    valid_line_time = F.when(is_valid_line(), F.col("utc_time"))
    return (
        parse_exports(exports, layout)
        .groupBy(*keys, status.alias("status"))
        .agg(
            F.count("line_no").alias("n_lines"),
            F.count(valid_line_time).alias("n_good"),
            F.min(valid_line_time).alias("first_time"),
            F.max(valid_line_time).alias("last_time"),
        )
    )


def build_column_catalog(exports: DataFrame) -> DataFrame:
    """Profile each column of each export: its role, narrowest inferred type, and value and null counts.

    Lines with the wrong field count and repeated header rows are ignored.
    """
    # Include the header line so that header-only files still appear in the catalog.
    cells = (
        _with_lines(exports)
        .select("file_id", "header", F.explode_outer("lines").alias("line"))
        .withColumn("fields", F.split("line", ","))
        .filter(F.size("fields") == F.size("header"))
        .withColumn("is_data", F.col("fields") != F.col("header"))
        .select(
            "file_id",
            "header",
            "is_data",
            F.posexplode("fields").alias("index", "text"),
        )
    )
    text = F.col("text")
    cell_type = (
        F.when(~F.col("is_data"), "header")
        .when(text.isin(*NULL_VALUES), "missing")
        .when(
            text.contains(":"),
            F.when(parse_wall_clock(text).isNotNull(), "timestamp").otherwise("string"),
        )
        .when(~text.rlike(rf"\A{DECIMAL_PATTERN}\z"), "string")
        .when(text.contains(".") | F.lower(text).contains("e"), "double")
        .otherwise("integer")
    )
    counted_types = ("missing", "integer", "double", "timestamp")
    group_keys = [
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        F.get("header", "index").alias("column_name"),
    ]
    column_stats = (
        cells.withColumn("kind", cell_type)
        .groupBy(*group_keys)
        .agg(
            F.count_if(~F.col("kind").isin("header", "missing")).alias("n_values"),
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in counted_types
            ),
        )
    )
    n_values = F.col("n_values")
    inferred_type = (
        F.when(n_values == 0, "empty")
        .when(n_values == F.col("n_integer"), "integer")
        .when(n_values == F.col("n_integer") + F.col("n_double"), "double")
        .when(n_values == F.col("n_timestamp"), "timestamp")
    )
    name = F.col("column_name")
    role = (
        F.when(name == "", "index")
        .when(name.isin(*TELEMETRY_LAYOUT.times), "time")
        .when(is_pv_channel(name), "pv")
    )
    return column_stats.select(
        "file_id",
        "column_no",
        "column_name",
        role.otherwise("other").alias("role"),
        inferred_type.otherwise("string").alias("inferred_type"),
        "n_values",
        "n_missing",
    )
