"""Directory helpers for the cluster's file systems, and scratch tables in its shared directory."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from quotemill.errors import LakeError

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


class HadoopDirectory:
    """Lightweight metadata operations on a directory, using the same Hadoop file system as Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._new_path(path)
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)

    @property
    def uri(self) -> str:
        return self._location.toString()

    def resolved_uri(self) -> str:
        """Return the physical URI of an existing directory, resolved through any Hadoop mount table."""
        return self._files.resolvePath(self._location).toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._child(name))

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isDirectory()

    def names(self, name: str = ".") -> list[str]:
        entries = self._files.listStatus(self._child(name)) if self.exists(name) else []
        return [entry.getPath().getName() for entry in entries]

    def file_names(self) -> Iterator[str]:
        """Yield the directory's file names, non-recursively, using the file system's paginated listing."""
        entries = self._files.listStatusIterator(self._location)
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName()

    def size_bytes(self, name: str = ".") -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        return self._files.rename(self._child(name), self._child(new_name))

    def _child(self, name: str):
        return self._new_path(self._location, name)


class WorkDirectory(HadoopDirectory):
    """A new, uniquely named directory under the shared directory. The library only deletes directories it created."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_shared_dir(spark)}/quotemill-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors, as configured by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise LakeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="quotemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_session_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the application exits."""
    work_dir = WorkDirectory(spark)
    work_dir.remove_on_exit()
    return work_dir.uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables `materialize` wrote inside the block. Each job and micro-batch runs in a scope."""
    work_dir = WorkDirectory(spark)
    token = _scratch_dir.set(work_dir.uri)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        work_dir.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the current scratch scope, or at exit if there is no scope."""
    return f"{_scratch_dir.get() or create_session_dir(spark)}/{uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back for reuse. The result survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    write_parquet(df, path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> None:
    """Write to a new directory. Doubles skip dictionary encoding: they rarely repeat and it nearly doubles the cost."""
    options = {
        f"parquet.enable.dictionary#{column}": False
        for column in _double_columns(df.schema)
    }
    df.write.options(**options).parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )


def _double_columns(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{nested_name}"
                for nested_name in _double_columns(field.dataType)
            )
        elif isinstance(field.dataType, DoubleType):
            yield field.name
