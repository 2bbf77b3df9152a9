"""Utilities for accessing the shared file system and materializing intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from cuffline.schemas import Fields

# Documents are highly repetitive, and zstd compresses them far better than Spark's default codec.
PARQUET_CODEC = "zstd"

# Write options for rows that contain full documents. Spark sizes read tasks by compressed bytes,
# but by default packs at most 32 files per task, so small files bound a task's uncompressed input.
DOCUMENT_WRITE_OPTIONS = {"compression": PARQUET_CODEC, "maxRecordsPerFile": "5000"}


class Location:
    """A file or folder on any file system that Spark supports (local, HDFS, object store)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path (scheme and authority), which resolves the same on any node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str) -> list[str]:
        """List the names of entries that start with `prefix`, sorted and with the prefix removed.

        To search subfolders, start the prefix with a glob pattern followed by a slash.
        """
        escaped_path = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self.path)
        pattern = Location(self.spark, f"{escaped_path}/{prefix}*")
        entries = self._file_system.globStatus(pattern._hadoop_path) or ()
        names = (entries[i].getPath().getName() for i in range(len(entries)))
        return sorted(name.removeprefix(prefix.rpartition("/")[2]) for name in names)

    def write_text(self, text: str = "") -> None:
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, _local_folder())


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="cuffline-")


def new_workspace(spark: SparkSession, label: str) -> Location:
    """Return a unique location under the shared folder for the sinks and state of a single run."""
    app_folder = shared_folder(spark) / f"cuffline-{spark.sparkContext.applicationId}"
    return app_folder / f"{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession, label: str) -> Iterator[Location]:
    """Create a temporary workspace folder and delete it on exit."""
    with ScratchScope() as scope:
        yield scope.make(new_workspace(spark, label))


class ScratchScope:
    """Manages the lifetime of intermediate results. Deletes only the folders it created."""

    def __init__(self) -> None:
        self._folders: list[Location] = []

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def make(self, folder: Location) -> Location:
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.make_folder()
        self._folders.append(folder)
        return folder

    @contextmanager
    def owning(self) -> Iterator[None]:
        """Activate this scope so that it owns everything `pin` materializes within the block."""
        token = _current_scratch_scope.set(self)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)

    def release(self) -> None:
        while self._folders:
            folder = self._folders.pop()
            folder._file_system.delete(folder._hadoop_path, True)


_current_scratch_scope: ContextVar[ScratchScope | None] = ContextVar(
    "owner", default=None
)


@contextmanager
def releasing_pins() -> Iterator[None]:
    """Delete all data pinned within the block on exit. Write or collect results before exiting."""
    with ScratchScope() as scope, scope.owning():
        yield


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a scratch folder that is deleted when the active `ScratchScope` is released.

    If no scope is active, the folder is deleted when the application exits.
    """
    folder = new_workspace(spark, label)
    if scope := _current_scratch_scope.get():
        return scope.make(folder)
    folder.make_folder()
    folder._file_system.deleteOnExit(folder._hadoop_path)
    return folder


def write_table(
    rows: DataFrame, location: Location, *partition_by: str, **options: str
) -> DataFrame:
    """Write a new Parquet table with the given writer `options` and read it back."""
    rows.write.options(**options).parquet(
        location.path, partitionBy=partition_by or None
    )
    return location.spark.read.schema(rows.schema).parquet(location.path)


def pin(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` in the shared folder so that the result survives executor loss.

    This gives Spark accurate size statistics for broadcast decisions and lets it split skewed join
    partitions, which it can't do on the direct output of an aggregation. See `scratch_folder` for
    when the data is deleted.
    """
    return write_table(
        rows, scratch_folder(rows.sparkSession, "pinned") / "rows", **options
    )


@contextmanager
def spooled(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize `rows` like `pin`, but delete the data when the block exits."""
    with temporary_workspace(rows.sparkSession, "spool") as folder:
        yield write_table(rows, folder / "rows", **options)


def empty_dataframe(spark: SparkSession, fields: Fields) -> DataFrame:
    """Return a DataFrame with the given fields that the optimizer recognizes as empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in fields.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
