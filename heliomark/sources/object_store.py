"""Text objects addressed by bucket and key, written and read on the executors.

Reads and writes are driven by a DataFrame of keys, and listing is also distributed, so no single process
holds all object names. Objects that Spark's file sources skip (empty ones, and names that begin with `_` or
`.`) are handled like any other.
"""

import os
import posixpath
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.session import (
    checkpoint_table,
    register_module_by_value,
    create_local_dataframe,
    spread,
)
from heliomark.sources.files import Folder

register_module_by_value(__name__)

STORE_ENV_VAR = "HELIOMARK_OBJECT_STORE"

# Maximum number of objects a read task holds in memory at a time.
MAX_OBJECTS_IN_MEMORY = 64

# After this many entries, a listing task returns its unvisited folders to be redistributed across tasks.
ENTRIES_PER_WALK = 10_000

# Escape the segments that a file system would normalize, to prevent path traversal out of the store.
SEGMENT_ESCAPES = {"": "%", ".": "%2E", "..": "%2E%2E"}


def get_configured_store() -> str | None:
    """Return the store's base location from the environment, or None if it is not set."""
    return os.environ.get(STORE_ENV_VAR) or None


def bucket_and_key() -> Column:
    """Build an object's name within a store from the `bucket_name` and `object_key` columns."""
    return F.concat_ws("/", "bucket_name", "object_key")


def _open_filesystem(base_uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(base_uri).scheme
    location = base_uri.removeprefix(f"{scheme}:")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _object_path(root: str, name: str) -> str:
    return "/".join(
        [
            root,
            *(
                SEGMENT_ESCAPES.get(segment, segment.replace("%", "%25"))
                for segment in name.split("/")
            ),
        ]
    )


def unescape_segment(segment: Column) -> Column:
    """Decode an escaped path segment back to the corresponding part of the object name."""
    return F.when(segment == "%", "").otherwise(
        F.coalesce(
            F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
        )
    )


def _walk(filesystem: fs.FileSystem, root: str, start_folder: str) -> Iterator[dict]:
    """Yield the files under a folder with their sizes, followed by any unvisited folders without a size."""
    folders, n_entries = deque([start_folder]), 0
    while folders and n_entries < ENTRIES_PER_WALK:
        folder = folders.popleft()
        for entry in filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root, folder))
        ):
            n_entries += 1
            if entry.is_file:
                yield {
                    "path": posixpath.join(folder, entry.base_name),
                    "size": entry.size,
                }
            elif entry.type == fs.FileType.Directory:
                folders.append(posixpath.join(folder, entry.base_name))
    yield from ({"path": folder} for folder in folders)


def _put_object(filesystem: fs.FileSystem, path: str, text: str) -> None:
    # A retried task rewrites the same object; moving a temp file into place keeps readers from seeing a partial write.
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(text.encode("utf-8"))
    filesystem.move(temp_path, path)


def _get_object(filesystem: fs.FileSystem, path: str) -> str | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.readall().decode("utf-8", errors="replace")
    except FileNotFoundError:
        return None


class ObjectStore:
    """Lists, reads and writes objects under a base path or URI that PyArrow can access from every executor."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base_uri = Folder(spark, base).uri()

    def files(self) -> DataFrame:
        """Return a snapshot of the relative `path` and `size` of every file in the store."""
        base_uri = self.base_uri
        schema = pa.schema({"path": pa.string(), "size": pa.int64()})

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = _open_filesystem(base_uri)
            for batch in batches:
                for folder in batch["path"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(_walk(filesystem, root, folder)), schema
                    )

        listings = []
        folders_df = create_local_dataframe(self.spark, [{"path": ""}], "path string")
        while True:
            listings.append(
                checkpoint_table(
                    folders_df.mapInArrow(list_folders, "path string, size long")
                )
            )
            if (unvisited_df := listings[-1].filter("size IS NULL")).isEmpty():
                return reduce(DataFrame.union, listings).filter("size IS NOT NULL")
            folders_df = spread(unvisited_df, "path")

    def put(self, df: DataFrame, name: Column, text: Column) -> None:
        """Write each row's `text` as a UTF-8 object called `name`. Rows with a null name or text are skipped."""
        base_uri = Folder(self.spark, self.base_uri).make()

        def write_objects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = _open_filesystem(base_uri)
            for batch in batches:
                for object_name, content in zip(*batch.columns, strict=True):
                    _put_object(
                        filesystem,
                        _object_path(root, object_name.as_py()),
                        content.as_py(),
                    )
                yield batch.select(["name"])

        objects_df = df.select(name.alias("name"), text.alias("text")).dropna()
        objects_df.mapInArrow(write_objects, "name string").write.format("noop").mode(
            "append"
        ).save()

    def read(self, df: DataFrame, name: Column, output_col: str) -> DataFrame:
        """Add `output_col` with the UTF-8 text of each row's named object, or null if the object does not exist."""
        return self._read(df, name, output_col, _object_path)

    def read_files(self, df: DataFrame, path: Column, output_col: str) -> DataFrame:
        """Like `read`, but for paths returned by `files`. A null path yields null without opening a file."""
        return self._read(df, path, output_col, posixpath.join)

    def _read(
        self,
        df: DataFrame,
        name: Column,
        output_col: str,
        resolve_path: Callable[[str, str], str],
    ) -> DataFrame:
        base_uri = self.base_uri

        def read_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = _open_filesystem(base_uri)
            for batch in batches:
                for start in range(0, batch.num_rows, MAX_OBJECTS_IN_MEMORY):
                    chunk = batch.slice(start, MAX_OBJECTS_IN_MEMORY)
                    texts = [
                        key and _get_object(filesystem, resolve_path(root, key))
                        for key in chunk[output_col].to_pylist()
                    ]
                    yield chunk.set_column(
                        chunk.schema.get_field_index(output_col),
                        output_col,
                        pa.array(texts, pa.string()),
                    )

        keyed_df = spread(df.withColumn(output_col, name), output_col)
        return keyed_df.mapInArrow(read_objects, keyed_df.schema.toNullable())
