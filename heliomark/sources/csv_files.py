"""Folders of CSV exports, laid out as `site_id=<site>/<any path>.csv` or as `<location>/<name>`.

An exports DataFrame has one row per file: its relative `path`, `file_id`, `site_id`, and a
`path_problem` if the path fails validation. Reading adds `csv_text`. Files are read whole
because each has its own header, while Spark's CSV source applies a single header to all files.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliomark.session import setting, useful_tasks
from heliomark.sources.object_store import ObjectStore, unescape_segment

# Files outside any site folder share this ID, so a single-site installation needs no folder layout.
DEFAULT_SITE_ID = 0

# Keeps each output file small enough to be read whole.
ROWS_PER_FILE = 200_000

# Matches the auxiliary files that writers produce: success markers, checksums and temporary output.
METADATA_FILE_PATTERN = r"(\A|/)(_SUCCESS\z|\.[^/]*\.crc\z|\.draft-[^/]*\z|_temporary/)"


def store_exports(exports_df: DataFrame, folder: str) -> str:
    """Write each row's `csv_text` (empty if null) to `site_id=<site>/<file_id>.csv`, and return the folder."""
    object_name = F.format_string("site_id=%s/%s.csv", "site_id", "file_id")
    ObjectStore(exports_df.sparkSession, folder).put(
        exports_df, object_name, F.coalesce("csv_text", F.lit(""))
    )
    return folder


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core. By default Spark starts one per site folder."""
    return setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        useful_tasks(spark),
    )


def _parse_canonical_integer(text: Column) -> Column:
    """Parse an integer in canonical form, or return null. `007` is rejected so that it cannot collide with `7`."""
    return F.when(text.try_cast("long").cast("string") == text, text.try_cast("long"))


def _site_id_from_path() -> Column:
    folder = F.regexp_extract("path", r"(?s)(?:\A|.*/)site_id=([^/]+)/", 1)
    return F.when(folder == "", str(DEFAULT_SITE_ID)).otherwise(
        unescape_segment(folder)
    )


def _with_file_ids(
    files: DataFrame, site_id: Column, path_problem: Column
) -> DataFrame:
    file_number = _parse_canonical_integer(
        F.regexp_extract("path", r"\Asite_id=[^/]+/([^/]+)\.csv\z", 1)
    )
    columns = {
        "file_id": F.coalesce(file_number, F.xxhash64("path")),
        "site_id": site_id,
        "path_problem": path_problem,
    }
    return files.withColumns(columns).drop("size")


def has_text_ids(files: DataFrame) -> bool:
    """Return whether any listed file is in a site folder with a non-integer ID."""
    return not files.filter(
        _parse_canonical_integer(_site_id_from_path()).isNull()
    ).isEmpty()


def assign_site_ids(files: DataFrame, text_ids: bool = False) -> DataFrame:
    """Convert a file listing to exports, parsing `site_id` from each path as an integer unless `text_ids` is set.

    `file_id` is the number in a path of the form `site_id=<site>/<number>.csv`, and otherwise a hash of the path.
    """
    site_id = (
        _site_id_from_path()
        if text_ids
        else _parse_canonical_integer(_site_id_from_path())
    )
    problem = F.when(~F.lower("path").endswith(".csv"), "not_a_csv_file").when(
        site_id.isNull(), "site_id_not_a_number"
    )
    return _with_file_ids(files, site_id, problem)


def assign_location_ids(files: DataFrame, min_depth: int = 1) -> DataFrame:
    """Convert a file listing to exports, using the parent folder name as `site_id` if at least `min_depth` deep."""
    segments = F.split("path", "/")
    folder = F.when(
        F.size(segments) > min_depth,
        F.nullif(unescape_segment(F.try_element_at(segments, F.lit(-2))), F.lit("")),
    )
    return _with_file_ids(files, folder, F.when(folder.isNull(), "no_location"))


class ExportFolder:
    """A folder of exports, on a file system that PyArrow can access from every executor."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._store = ObjectStore(spark, str(location))

    def files(self) -> DataFrame:
        """Recursively list the `path` and `size` of every data file, without opening any."""
        return self._store.files().filter(~F.col("path").rlike(METADATA_FILE_PATTERN))

    def read(self, exports_df: DataFrame) -> DataFrame:
        """Add `csv_text` to this folder's exports. Files with a `path_problem` are not opened."""
        return self._store.read_files(
            exports_df,
            F.when(F.col("path_problem").isNull(), F.col("path")),
            "csv_text",
        )

    def watch(self, files_per_batch: int, text_ids: bool) -> DataFrame:
        """Stream the exports with their text and IDs from `assign_site_ids`, processing each file once."""
        reader = self._spark.readStream.options(
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter="*.[cC][sS][vV]",
            maxFilesPerTrigger=files_per_batch,
            # A late-arriving export may have an old modification time; by default Spark ignores it after a week.
            maxFileAge="36500d",
        )
        base_depth = len(
            [segment for segment in self._store.base_uri.split("/") if segment]
        )
        path = unescape_segment(
            F.regexp_replace("_metadata.file_path", rf"\A([^/]+/+){{{base_depth}}}", "")
        )
        files = reader.format("text").load(self._store.base_uri)
        return assign_site_ids(
            files.select(path.alias("path"), F.col("value").alias("csv_text")), text_ids
        )

    def unwatched(self, text_ids: bool) -> DataFrame:
        """Return the exports that Spark skips in `watch`: empty, non-CSV and hidden files."""
        is_hidden = F.col("path").rlike(r"(\A|/)(\.|_[^=/]*(/|\z))")
        skipped_df = self.files().filter(
            (F.col("size") == 0) | is_hidden | ~F.lower("path").endswith(".csv")
        )
        problem = F.coalesce("path_problem", F.when(is_hidden, "hidden_name"))
        return assign_site_ids(skipped_df, text_ids).withColumns(
            {"path_problem": problem, "csv_text": F.lit("")}
        )


def write_site_csv(
    df: DataFrame,
    folder: str,
    order: str,
    *,
    split_sites: bool = False,
    in_ranges: bool = False,
) -> None:
    """Write CSV files with headers, partitioned by site, overwriting any previous output.

    Each file is sorted by `order`. By default, sites are rebalanced across tasks by shuffle size, which
    suits distinct rows. If there may be many duplicates, pass `split_sites` to range-partition instead.
    Pass `in_ranges` to skip the shuffle and sort if `df` is already range-partitioned and sorted by site and `order`.
    """
    if in_ranges:
        partitioned_df = df
    elif split_sites:
        # The source partition ID breaks ties between duplicates. The partition count is fixed because
        # Spark would coalesce partitions by compressed size, and duplicates compress to almost nothing.
        partitioned_df = df.repartitionByRange(
            useful_tasks(df.sparkSession), "site_id", order, F.spark_partition_id()
        )
    else:
        partitioned_df = df.hint("rebalance", "site_id")
    sorted_df = (
        partitioned_df
        if in_ranges
        else partitioned_df.sortWithinPartitions("site_id", order)
    )
    writer = sorted_df.write.mode("overwrite").partitionBy("site_id")
    writer.options(
        partitionOverwriteMode="static", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder, header=True)


def read_site_csv(
    spark: SparkSession,
    base: str,
    schema: StructType,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read `write_site_csv` output under `base`, validating the headers. `only` limits the read to those folders."""
    if only is not None and not only:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema).option("basePath", base)
    with limit_listing_parallelism(spark):
        return reader.csv(list(only or [base]), header=True, enforceSchema=False).to(
            schema.toNullable()
        )
