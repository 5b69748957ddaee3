"""SparkSession setup for the CLI, and job utilities that work with any session."""

import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries and model fits run the same plans repeatedly. By default Spark caches only 100
    # generated classes and recompiles them for each streaming query.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python stack trace per column expression is slow for wide tables like the training table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "heliomark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on the default settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session that runs on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="heliomark-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for runs that specify no output directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` to shared storage to avoid recomputation on reuse or executor loss."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def useful_tasks(spark: SparkSession) -> int:
    """Return the task count needed to use all cores. A cluster may still scale up to its shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local_mode(spark) else max(cores, shuffle_partitions(spark))


def spread(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition `table` across all cores, for work that is compute-intensive relative to the data size."""
    return table.repartition(useful_tasks(table.sparkSession), *keys)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist `table` for the duration of a `with` block. Lost cache blocks are recomputed."""
    if table.is_cached:
        yield table
        return
    try:
        yield table.persist()
    finally:
        table.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a session config for the duration of a `with` block, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of model parameters or settings. Arrow embeds it in the plan, so no task has to build it."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
