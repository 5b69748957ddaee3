"""Job output folders, and the bookkeeping that lets a rerun resume from completed work."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliomark.session import new_run_folder
from heliomark.sources.files import Folder


class SettingsMismatch(ValueError):
    """Raised when an output folder contains results produced with different settings."""


class OutputFolder(Folder):
    """A job's output folder. Each result is written to its own subfolder; other contents are left untouched.

    If no location is given, the job gets a new folder under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, location: str | None, job: str):
        super().__init__(spark, location or new_run_folder(spark, job))

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a result as Parquet, overwriting any previous output, and return it read back from storage."""
        table.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the result `name` if a previous run completed it; otherwise write and return `build_fn()`."""
        if self.exists(f"{name}/_SUCCESS"):
            return self.spark.read.parquet(self.path(name))
        return self.write(name, build_fn())

    def pin_settings(self, namespace: str, **settings: object) -> None:
        """Record a resumable job's settings, and raise `SettingsMismatch` if a later run's settings differ."""
        settings_file = f"_settings/{namespace}.json"
        requested = json.loads(json.dumps(settings, default=str))
        if not self.exists(settings_file):
            self.create_json(settings_file, requested)
        elif (pinned := self.read_json(settings_file)) != requested:
            raise SettingsMismatch(
                f"{self.location} was started with {pinned}, not {requested}; use a new folder"
            )


class LoadLog:
    """A commit log for tables in one folder that are appended together in numbered loads, as `<table>/load=<n>`.

    A load is committed once `finish` writes its marker. An interrupted run leaves at most one uncommitted load,
    which is invisible to readers and is overwritten by the next run.
    """

    MARKS = "_finished_loads"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.n_finished = len(folder.names_in(self.MARKS))

    def finished_paths(self, table: str) -> list[str]:
        return [
            self.folder.path(f"{table}/load={load_number}")
            for load_number in range(self.n_finished)
        ]

    def open_path(self, table: str) -> str:
        """Return the table's output path for the in-progress load."""
        return self.folder.path(f"{table}/load={self.n_finished}")

    def write(self, table: str, df: DataFrame) -> None:
        """Write the table's rows for the in-progress load as Parquet."""
        df.write.mode("overwrite").parquet(self.open_path(table))

    def read(self, table: str, like: DataFrame) -> DataFrame:
        """Read all committed Parquet loads of a table, using the schema of `like`."""
        if not self.n_finished:
            return like.limit(0)
        return self.folder.spark.read.schema(like.schema).parquet(
            *self.finished_paths(table)
        )

    def finish(self) -> None:
        self.folder.create_json(
            f"{self.MARKS}/{self.n_finished}.json", {"load": self.n_finished}
        )
        self.n_finished += 1
