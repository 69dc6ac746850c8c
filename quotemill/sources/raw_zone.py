"""The Raw zone: all ingested data, stored byte for byte under an object key."""

from copy import copy
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.folders import HadoopDirectory
from quotemill.functions.times import as_utc, parse_key_timestamp, timestamp_literal
from quotemill.schemas import ARCHIVE_KEY_PATTERN, RAW_OBJECTS
from quotemill.session import repartition_if_small
from quotemill.sources.file_streams import stream_files
from quotemill.sources.keyed_table import KeyedTable
from quotemill.sources.object_files import encode_file_name, write_objects

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark assumes an open cost of 4 MB per file, so a split of small objects holds very little data.
_SPLITS_PER_TASK = 32
_STREAM_TASKS_PER_CORE = 2


class RawZone:
    """Stores new objects as files under `objects/`. Older ones may be compacted into Parquet packs, one row each.

    Packs keep a long history of small files cheap to scan. A file takes precedence over a packed object with the same
    key, and both are read as rows of (object_key, modified_at, size_bytes, body). Spark doesn't list zero-byte files,
    so an empty object is visible only in a pack. For a posted batch's file, `modified_at` is the arrival time in its
    key, regardless of when it was written or copied, because replays depend on arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = f"{path}/objects"
        self.packs = KeyedTable(spark, f"{path}/packs", RAW_OBJECTS, ["object_key"])

    def objects(self, prefix: str = "", since: datetime | None = None) -> DataFrame:
        """Read the objects in the directory `prefix` (all by default), skipping those stored before `since`."""
        packed_df = filter_packed_objects(self.packs.read(), prefix)
        files = self._files(prefix, since)
        if since:
            packed_df = packed_df.filter(f"modified_at >= {timestamp_literal(since)}")
        return _merge_packed_and_files(
            repartition_if_small(packed_df, "object_key"), files
        )

    def listed_once(self) -> "RawZone":
        """Return a copy for read-only jobs that caches each directory listing on first read."""
        zone = copy(self)
        zone._files = cache(self._files)
        return zone

    def listing(self, prefix: str = "") -> DataFrame:
        """List object metadata: like `objects`, without the `body` column."""
        return _merge_packed_and_files(
            filter_packed_objects(self.packs.read(), prefix), self._files(prefix)
        ).drop("body")

    def listing_from(self, key_prefix: str) -> DataFrame:
        """List the objects whose key starts with `key_prefix`. Only the directory part of the prefix is scanned."""
        return self.listing(key_prefix.rpartition("/")[0]).filter(
            col("object_key").startswith(key_prefix)
        )

    def stream(self, prefix: str) -> DataFrame:
        """Stream the files in the directory `prefix`, reading each once.

        Spark would run one listing task per new file, so listing parallelism is capped unless the session sets it.
        The number of read tasks per micro-batch also scales with the core count rather than the file count.
        """
        if self.spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
            self.spark.conf.set(
                _LISTING_PARALLELISM_CONF, self.spark.sparkContext.defaultParallelism
            )
        directory = self._subfolder(prefix)
        directory.create()
        files = stream_files(
            self.spark,
            directory.uri,
            _BINARY_FILE_SCHEMA,
            "binaryFile",
            recursiveFileLookup=True,
        )
        return self._as_objects(
            files.coalesce(
                _STREAM_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
        )

    def put(self, objects: DataFrame, replace: bool = True) -> int:
        """Write (object_key, body) rows and return the object count. Existing objects are kept if `replace` is false.

        A large object may be split across several rows, which are concatenated in the order of their `piece` column.
        """
        return self.write_files(objects if replace else self.unpacked(objects), replace)

    def unpacked(self, objects: DataFrame) -> DataFrame:
        """Return the rows whose object_key is not in any pack."""
        return objects.join(self.packs.read(), "object_key", "left_anti")

    def write_files(
        self, objects: DataFrame, replace: bool, partition_by: str = "object_key"
    ) -> int:
        """Write objects like `put`, without checking the packs for existing keys.

        All pieces of an object must share a `partition_by` value. Input already partitioned by it is not reshuffled.
        """
        if "piece" in objects.columns:
            objects = objects.repartition(partition_by).sortWithinPartitions(
                "object_key", "piece"
            )
        directory = self._subfolder("")
        directory.create()
        write_partition = partial(write_objects, directory.resolved_uri(), replace)
        counts = objects.selectExpr(
            "object_key", "CAST(body AS BINARY) AS body"
        ).mapInArrow(write_partition, "objects BIGINT")
        return counts.selectExpr("coalesce(sum(objects), 0)").first()[0]

    def pack(self) -> int:
        """Compact new or modified files into a new pack and return their count. The files can then be expired."""
        files = self._files("")
        if files is None:
            return 0
        return self.packs.update(
            lambda packed_df: files.join(
                packed_df, ["object_key", "modified_at"], "left_anti"
            )
        ).count()

    def _files(self, prefix: str, since: datetime | None = None) -> DataFrame | None:
        directory = self._subfolder(prefix)
        if not directory.exists():
            return None
        files = self.spark.read.format("binaryFile").load(
            directory.uri, recursiveFileLookup=True
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
        )
        if since:
            files = files.filter(
                f"modificationTime >= TIMESTAMP_LTZ'{since.isoformat(sep=' ')}Z'"
            )
        return self._as_objects(files.coalesce(num_partitions))

    def _as_objects(self, files: DataFrame) -> DataFrame:
        relative_path = f"substr(path, {len(self._subfolder('').uri) + 2})"
        arrival_time = parse_key_timestamp(
            f"regexp_extract({relative_path}, r'{ARCHIVE_KEY_PATTERN}', 2)"
        )
        return files.selectExpr(
            f"coalesce(try_url_decode(replace({relative_path}, '+', '%2B')), {relative_path}) AS object_key",
            f"coalesce({arrival_time}, {as_utc('modificationTime')}) AS modified_at",
            "length AS size_bytes",
            "CAST(content AS STRING) AS body",
        )

    def _subfolder(self, prefix: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.folder}/{encode_file_name(prefix)}")


def _merge_packed_and_files(packed_df: DataFrame, files: DataFrame | None) -> DataFrame:
    if files is None:
        return packed_df
    return packed_df.join(
        files.select("object_key"), "object_key", "left_anti"
    ).unionByName(files)


def filter_packed_objects(packed_df: DataFrame, prefix: str = "") -> DataFrame:
    """Return the packed objects in the directory `prefix` (all by default)."""
    if prefix:
        packed_df = packed_df.filter(col("object_key").startswith(f"{prefix}/"))
    return packed_df.selectExpr(
        "object_key",
        "modified_at",
        "CAST(octet_length(body) AS BIGINT) AS size_bytes",
        "body",
    )
