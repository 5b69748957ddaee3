"""A keyed, merge-on-read Parquet table with atomic commits, which stays readable if a job is interrupted.

    <folder>/data/<version>-<id>/part=<value>/    a layer: the rows of one partition that a version changed
    <folder>/versions/<version>.json              the manifest: each partition's layers, and the loads applied

A commit writes only the affected keys, as a new layer, and becomes visible when its manifest is
created. Readers resolve each key from the newest layer that contains it. Similarly sized layers are
compacted periodically, so a row is rewritten a logarithmic number of times. Plain Parquet supports
none of this, and Spark does not bundle a table format that does. A table supports one writer at a
time; a concurrent writer fails instead of overwriting the other's commit.
"""

import operator
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliomark.operators.skew import aggregate_range_partitioned
from heliomark.session import cached
from heliomark.sources.files import Folder

# Partition granularity for new tables: the period (`day`, `week` or `month`) and the number of site buckets.
PERIOD_SETTING = "spark.heliomark.partitionPeriod"
SITE_BUCKETS_SETTING = "spark.heliomark.siteBuckets"

# How many versions a slow reader may lag before a long-running writer deletes the files it is reading.
KEPT_VERSIONS = 10

MAX_LAYERS = 8

# Metadata columns stored with each row: the version that wrote it, and whether it is a tombstone.
WRITTEN_BY, REMOVED = "_version", "_removed"

CombineFn = Callable[[DataFrame], DataFrame]


class LoadId(NamedTuple):
    """Identifies an input batch so that writes are idempotent. Numbers increase within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    """A version's manifest. `layers` maps each partition to its layer paths and sizes in bytes, oldest first."""

    partition_by: str | None
    period: str
    site_buckets: int
    key: Sequence[str] | None
    number: int = 0
    schema: dict | None = None
    layers: dict[str, dict[str, int]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def partition(self) -> Column:
        if self.partition_by is None:
            return F.lit("all")
        if self.partition_by == "site_id":
            return F.pmod(F.xxhash64("site_id"), F.lit(self.site_buckets)).cast(
                "string"
            )
        day = F.to_date(self.partition_by)
        return (day if self.period == "day" else F.trunc(day, self.period)).cast(
            "string"
        )

    def hour(self) -> Column | None:
        """Return each row's hours since the Unix epoch, or None if the table is not partitioned by time."""
        if self.partition_by in (None, "site_id"):
            return None
        return F.unix_date(F.to_date(self.partition_by)).cast("long") * 24 + F.hour(
            self.partition_by
        )

    def key_of(self, df: DataFrame) -> Sequence[str]:
        return self.key or [
            name for name in df.columns if name in ("site_id", self.partition_by)
        ]

    def files(self) -> set[str]:
        return {_version_file(self.number)}.union(*self.layers.values())


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _select_layers_to_compact(layers: dict[str, int]) -> list[str]:
    """Select the newest two layers, then older ones while each is at most twice the total size selected so far."""
    names = list(layers)
    sizes = list(layers.values())
    n_selected = 2
    while n_selected < len(sizes) and sizes[-n_selected - 1] <= 2 * sum(
        sizes[-n_selected:]
    ):
        n_selected += 1
    return names[-n_selected:]


class VersionedTable:
    """A versioned table stored as `name` under the folder `parent`.

    `partition_by` is one of the key columns: a date or timestamp, truncated to periods, or `site_id`,
    hashed into buckets. `key` defaults to that column and `site_id`. Keys must not be null, and all
    rows with the same key are updated together. An existing table keeps its original layout.
    """

    def __init__(
        self,
        parent: Folder,
        name: str,
        partition_by: str | None = None,
        key: Sequence[str] | None = None,
    ):
        self._spark = spark = parent.spark
        self._folder = Folder(spark, parent.path(name))
        if manifests := self._folder.names_in("versions"):
            self._current = self._version(f"versions/{manifests[-1]}")
        elif (period := spark.conf.get(PERIOD_SETTING, "month")) in (
            "day",
            "week",
            "month",
        ):
            self._current = _Version(
                partition_by,
                period,
                int(spark.conf.get(SITE_BUCKETS_SETTING, "4")),
                key,
            )
        else:
            raise ValueError(
                f"{PERIOD_SETTING} must be day, week or month, not {period}"
            )
        self._written_here: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    @property
    def exists(self) -> bool:
        return self._current.number > 0

    @property
    def loads(self) -> list[LoadId]:
        """The latest load applied from each source."""
        return [LoadId(*entry) for entry in self._current.loads.items()]

    def has(self, load: LoadId | None) -> bool:
        """Return whether `load` has already been applied."""
        return (
            load is not None and self._current.loads.get(load.source, -1) >= load.number
        )

    def read(self) -> DataFrame:
        return self._rows(self._current.layers.values())

    def read_previous(self) -> DataFrame:
        """Read the table as of the previous version."""
        return self._rows(self._previous_layers().values())

    def read_new_partitions(self) -> DataFrame:
        """Read the partitions created by the latest commit. All of their rows were added by that commit."""
        previous_layers = self._previous_layers()
        return self._rows(
            layers
            for part, layers in self._current.layers.items()
            if part not in previous_layers
        )

    def in_old_partitions(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the partitions that existed before the latest commit. If none did, `df` is not scanned."""
        return df.filter(self._current.partition().isin(list(self._previous_layers())))

    def near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the site buckets or date ranges of `df`, pruning other files and row groups."""
        version = self._current
        partition_col = self._current.partition_by
        day = (
            F.lit(None).cast("date")
            if partition_col in (None, "site_id")
            else F.to_date(partition_col)
        )
        bounds = (
            df.groupBy(version.partition())
            .agg(F.min(day), F.date_add(F.max(day), 1))
            .collect()
        )
        stored_df = self._rows(
            version.layers[part] for part, _, _ in bounds if part in version.layers
        )
        date_filters = [
            (F.col(partition_col) >= start) & (F.col(partition_col) < end)
            for _, start, end in bounds
            if start
        ]
        return (
            stored_df.filter(reduce(operator.or_, date_filters))
            if 0 < len(date_filters) <= 100
            else stored_df
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the stored rows to `keys_df` on all of its columns, which must include `partition_by`."""
        stored_df = self.near(keys_df)
        keys_df = keys_df.filter(
            self._current.partition().isin(list(self._current.layers))
        )
        return stored_df.join(keys_df, keys_df.columns, "left_semi").to(
            stored_df.schema
        )

    def merge(
        self, df: DataFrame, combine_fn: CombineFn, load: LoadId | None = None
    ) -> None:
        """Reduce `df` and any stored rows with the same keys using `combine_fn`, and upsert the result."""
        if not self.exists:
            self.upsert(combine_fn(df), load)
        elif not self.has(load):
            with cached(combine_fn(df)) as new_df:
                stored_df = self.matching(new_df.select(*self._current.key))
                self.upsert(
                    combine_fn(stored_df.unionByName(new_df, allowMissingColumns=True)),
                    load,
                )

    def merge_records(
        self, df: DataFrame, combine_fn: CombineFn, load: LoadId | None = None
    ) -> None:
        """Like `merge`, but optimized for input that is cheap to read and has few duplicate keys.

        One shuffle both aggregates and partitions the rows, provided `combine_fn` groups with `skew.group_by_keys`.
        """
        if self.has(load):
            return
        version = self._current
        key = sorted(version.key_of(df), key=lambda name: name != version.partition_by)

        def combine_and_commit(records_df: DataFrame) -> None:
            changes_df = aggregate_range_partitioned(
                records_df, key, combine_fn, version.hour()
            ).withColumn(REMOVED, F.lit(False))
            self._commit(changes_df, version.layers, load, in_ranges=True)

        if not self.exists:
            combine_and_commit(df)
        else:
            with cached(self.matching(df.select(*key))) as stored_df:
                combine_and_commit(stored_df.unionByName(df, allowMissingColumns=True))

    def upsert(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Write `df`, replacing any stored rows with the same keys without having to look them up."""
        self._commit(df.withColumn(REMOVED, F.lit(False)), self._current.layers, load)

    def insert_missing(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Insert the rows of `df` whose keys are not already in the table."""
        self.upsert(
            (
                df.join(self.near(df), list(self._current.key), "left_anti")
                if self.exists
                else df
            ),
            load,
        )

    def revise(
        self, scope: DataFrame, df: DataFrame, load: LoadId | None = None
    ) -> None:
        """Replace the rows in `matching(scope)` with `df`, which must have one row per key. Writes only the diff."""
        if not self.exists:
            self.upsert(df, load)
        elif not self.has(load):
            key = list(self._current.key)
            old_df = self.matching(scope).select(
                *key, F.struct(*df.columns).alias("old")
            )
            joined_df = df.select(*key, F.struct("*").alias("new")).join(
                old_df, key, "full"
            )
            columns = [
                name if name in key else F.col("new")[name].alias(name)
                for name in df.columns
            ]
            changes_df = joined_df.filter("NOT new <=> old").select(
                *columns, F.col("new").isNull().alias(REMOVED)
            )
            self._commit(changes_df, self._current.layers, load)

    def overwrite(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Replace the entire contents of the table with `df`."""
        self._commit(df.withColumn(REMOVED, F.lit(False)), {}, load)

    def superseded_paths(self) -> list[str]:
        """List the paths that are safe to delete: unused by the last `KEPT_VERSIONS` versions or in-progress writes."""
        manifests = [f"versions/{name}" for name in self._folder.names_in("versions")]
        retained = set().union(
            *(
                self._version(manifest).files()
                for manifest in manifests[-KEPT_VERSIONS:]
            )
        )
        data_dirs = [
            f"data/{name}"
            for name in self._folder.names_in("data")
            if int(name[:10]) <= self._current.number
        ]
        layers = [
            f"{data_dir}/{name}"
            for data_dir in data_dirs
            for name in self._folder.names_in(data_dir)
        ]
        return [
            self._folder.path(name)
            for name in [*manifests, *layers]
            if name not in retained
        ]

    def _commit(
        self,
        changes_df: DataFrame,
        base_layers: dict[str, dict[str, int]],
        load: LoadId | None,
        in_ranges: bool = False,
    ) -> None:
        if self.has(load):
            return
        old_version = self._current
        new_version = replace(
            old_version,
            key=old_version.key_of(changes_df),
            number=old_version.number + 1,
            schema=changes_df.drop(REMOVED).schema.toNullable().jsonValue(),
            layers={part: dict(layers) for part, layers in base_layers.items()},
            loads=old_version.loads | ({load.source: load.number} if load else {}),
        )
        self._add_layers(
            new_version,
            changes_df.withColumn(WRITTEN_BY, F.lit(new_version.number).cast("long")),
            in_ranges,
        )
        self._fold(new_version)
        self._folder.create_json(_version_file(new_version.number), asdict(new_version))
        self._written_here.add(_version_file(new_version.number))
        self._current = new_version
        self._retire()

    def _add_layers(
        self, version: _Version, df: DataFrame, in_ranges: bool = False
    ) -> None:
        data_dir = f"data/{version.number:010d}-{uuid.uuid4().hex[:8]}"
        partitioned_df = df.withColumn("part", version.partition())
        if not in_ranges:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df = partitioned_df.sortWithinPartitions(
            "part", version.partition_by or "part"
        )
        partitioned_df.write.partitionBy("part").parquet(self._folder.path(data_dir))
        for name in self._folder.names_in(data_dir):
            layer = f"{data_dir}/{name}"
            version.layers.setdefault(name.removeprefix("part="), {})[layer] = (
                self._folder.size(layer)
            )
            self._written_here.add(layer)

    def _fold(self, version: _Version) -> None:
        to_compact = {
            part: _select_layers_to_compact(layers)
            for part, layers in version.layers.items()
            if len(layers) > MAX_LAYERS
        }
        if not to_compact:
            return
        for part, names in to_compact.items():
            version.layers[part] = {
                name: size
                for name, size in version.layers[part].items()
                if name not in names
            }
        is_fully_compacted = version.partition().isin(
            [part for part in to_compact if not version.layers[part]]
        )
        latest_df = self._newest(
            version, [name for names in to_compact.values() for name in names]
        )
        self._add_layers(
            version, latest_df.filter(~(F.col(REMOVED) & is_fully_compacted))
        )

    def _retire(self) -> None:
        """Delete expired files to limit disk usage in long runs. Only files written by this instance are deleted."""
        self._superseded.append(self._written_here - self._current.files())
        self._written_here &= self._current.files()
        if len(self._superseded) > KEPT_VERSIONS:
            for name in self._superseded.popleft():
                self._folder.remove(name)

    def _version(self, manifest: str) -> _Version:
        return _Version(**self._folder.read_json(manifest))

    def _previous_layers(self) -> dict[str, dict[str, int]]:
        previous_number = self._current.number - 1
        return (
            self._version(_version_file(previous_number)).layers
            if previous_number > 0
            else {}
        )

    def _rows(self, partitions: Iterable[dict[str, int]]) -> DataFrame:
        """Read each key's latest rows. Only the delta layers, which are small relative to the base, are sorted."""
        if not self.exists:
            raise FileNotFoundError(
                f"nothing has been written to {self._folder.location}"
            )
        version = self._current
        partition_layers = [list(layers) for layers in partitions]
        df = self._scan(
            version, [layers[0] for layers in partition_layers if len(layers) == 1]
        )
        if delta_layers := [name for layers in partition_layers for name in layers[1:]]:
            base_df = self._scan(
                version, [layers[0] for layers in partition_layers if len(layers) > 1]
            )
            unchanged_df = base_df.join(
                self._scan(version, delta_layers), list(version.key), "left_anti"
            )
            df = (
                self._newest(version, delta_layers)
                .unionByName(unchanged_df)
                .unionByName(df)
            )
        return df.filter(~F.col(REMOVED)).drop(WRITTEN_BY, REMOVED)

    def _newest(self, version: _Version, layers: list[str]) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*version.key).orderBy(F.desc(WRITTEN_BY))
        )
        return (
            self._scan(version, layers)
            .withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age")
        )

    def _scan(self, version: _Version, layers: list[str]) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add(REMOVED, "boolean")
            .add(WRITTEN_BY, "long")
        )
        if not layers:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*map(self._folder.path, layers))
