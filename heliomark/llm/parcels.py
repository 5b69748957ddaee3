"""Pack integer columns into one compressed row (a parcel) per destination, to shuffle far more values than documents.

A corpus has about as many shingles or n-grams as words. As Spark rows they would take several
times the size of the text; as compressed columns they take little more than their hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from heliomark.llm.arrays import run_bounds
from heliomark.session import useful_tasks

PARCEL_SCHEMA = "destination int, n_values long, payload binary"

# Maximum number of parcels that one batch of values is split into.
FAN_OUT = 2048
VALUES_PER_BATCH = 1_000_000

# Each destination gets its own task, up to this multiple of the usual task count.
MAX_WAVES = 8


def _pack(destinations: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Serialize `columns` into one compressed row per destination, preserving the order of the values."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    bounds = run_bounds(sort_keys[order])
    # Byte shuffle: store bytes of equal significance together so that the unused ones compress to almost nothing.
    byte_planes = np.empty((len(columns), 8, len(order)), np.uint8)
    for column_planes, column in zip(byte_planes, columns):
        column_planes[:] = column[order].astype("<i8").view(np.uint8).reshape(-1, 8).T
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(byte_planes[..., start:end].tobytes(), asbytes=True)
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "destination": pa.array(destinations[order[bounds[:-1]]], pa.int32()),
            "n_values": np.diff(bounds),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _unpack(parcels: pa.Table | pa.RecordBatch, n_columns: int) -> np.ndarray:
    """Deserialize and concatenate parcels into an int64 matrix with one row per packed column."""
    sizes = parcels["n_values"].to_pylist()
    values = np.empty((n_columns, sum(sizes), 8), np.uint8)
    codec, offset = pa.Codec("zstd"), 0
    for size, payload in zip(sizes, parcels["payload"]):
        byte_planes = np.frombuffer(
            codec.decompress(payload.as_buffer(), n_columns * 8 * size), np.uint8
        )
        values[:, offset : offset + size] = byte_planes.reshape(
            n_columns, 8, size
        ).transpose(0, 2, 1)
        offset += size
    return values.view("<i8")[..., 0]


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes rows of `n_columns` integers to destinations numbered from 0.

    With more than `FAN_OUT` destinations, one parcel per destination would hold only a few values. The
    shuffle then takes several hops: parcels first go to ranges of destinations, where they are merged
    and split again into narrower ranges.
    """

    n_destinations: int
    n_columns: int

    def strides(self) -> list[int]:
        """Return the number of destinations that one parcel covers at each hop."""
        strides = [1]
        while strides[0] * FAN_OUT < self.n_destinations:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def pack(
        self, destinations: np.ndarray, columns: Sequence[np.ndarray], hop: int = 0
    ) -> pa.RecordBatch:
        """Serialize `columns` into `PARCEL_SCHEMA` rows for the given hop."""
        stride = self.strides()[hop]
        return (
            _pack(destinations // stride, [*columns, destinations])
            if stride > 1
            else _pack(destinations, columns)
        )

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Deserialize one destination's parcels into a matrix with one row per packed column."""
        return _unpack(parcels, self.n_columns)


def _forward(
    route: ShuffleRoute, hop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            run_bounds(np.cumsum(batch["n_values"]) // VALUES_PER_BATCH).tolist()
        ):
            *columns, destinations = _unpack(batch[start:end], route.n_columns + 1)
            yield route.pack(destinations, columns, hop)


def shuffle_parcels(route: ShuffleRoute, parcels: DataFrame) -> GroupedData:
    """Shuffle the output of `route.pack` and group it by final `destination`."""
    for hop, stride in enumerate(route.strides()[:-1], start=1):
        # Salt by partition id: a retried task may batch its rows differently, but sends them to the same partitions.
        repartitioned = parcels.repartition(
            "destination", F.spark_partition_id() % stride
        ).sortWithinPartitions("destination")
        parcels = repartitioned.mapInArrow(partial(_forward, route, hop), PARCEL_SCHEMA)
    return group_by_destination(route, parcels)


def group_by_destination(route: ShuffleRoute, df: DataFrame) -> GroupedData:
    """Group any DataFrame by `destination`, co-partitioned with the output of `shuffle_parcels`."""
    # Destinations are equally large, so round-robin assignment is more balanced than hash partitioning.
    n_tasks = min(route.n_destinations, MAX_WAVES * useful_tasks(df.sparkSession))
    return df.repartitionById(n_tasks, "destination").groupBy("destination")
