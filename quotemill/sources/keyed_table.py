"""Parquet tables with a unique key and atomic inserts and updates.

Plain Parquet has no MERGE, and overwriting a directory breaks concurrent readers. Each write therefore goes to new
directories, called *parts*, and is committed when a versioned manifest lists them. A job that fails before committing
has no effect, a change to a few rows writes only those rows, and no stored file is ever modified or deleted.

Writes are partitioned by source, and large ones are also bucketed by ticker, so reads can prune partitions by source
or ticker. When too many parts accumulate, the next write first compacts the newest ones.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from math import ceil
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from quotemill.errors import LakeError, WriteConflictError
from quotemill.folders import HadoopDirectory, materialize, write_parquet
from quotemill.functions.columns import with_sql_columns, is_one_of
from quotemill.functions.tickers import TICKER_HASH
from quotemill.operators.joins import prune_for_join, anti_join
from quotemill.operators.ranking import first_per_key
from quotemill.schemas import SOURCES
from quotemill.session import BUCKET_BYTES, empty_frame, get_setting

DELETED_COLUMN = "_deleted"
MAX_PARTS = 12

_PART, _VERSION = "_part", "_version"
_MANIFEST = "manifest.json"
_MAX_ATTEMPTS = 20
_COMPACTED_BUCKETS = 8
_OTHER_SOURCE = "other"

# Write operations. An upsert replaces rows without reading them, while an update computes new values from them. A
# rewrite replaces all rows. A compaction replaces parts without changing any rows.
_INSERT, _UPSERT, _UPDATE, _REWRITE, _COMPACTION = (
    "insert",
    "upsert",
    "update",
    "rewrite",
    "compaction",
)

Progress = Mapping[str, int]


@dataclass(frozen=True)
class Part:
    """A data directory and the version that last changed any of its rows. `source` is None only for adopted data."""

    name: str
    path: str
    overrides: bool
    size_bytes: int
    source: str | None = None
    buckets: int = 1
    version: int = 0

    def may_share_keys(self, other: "Part") -> bool:
        return None in (self.source, other.source) or self.source == other.source


@dataclass(frozen=True)
class Manifest:
    """A table version: its parts, with later ones overriding earlier ones, and the committed offset of each input.

    `kind` is the operation that created it. Tombstones up to version `settled` may have been purged.
    """

    version: int = 0
    parts: tuple[Part, ...] = ()
    progress: Progress = field(default_factory=dict)
    kind: str = _INSERT
    settled: int = 0

    @property
    def size_bytes(self) -> int:
        return sum(part.size_bytes for part in self.parts)


@dataclass(frozen=True)
class InsertResult:
    """An insert's input rows or their keys (valid within the current scratch scope) and the rows it inserted."""

    offered: DataFrame
    inserted: DataFrame


class KeyedTable:
    """A versioned table at `path`. Keys must be unique within each write.

    A write may commit `progress`, an offset per named input, atomically with its rows. A job that resumes from these
    offsets processes each input exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._order = list(order or key)
        self._newest_seen = Manifest()

    @classmethod
    def reopen(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the table at `path` using the definition in its first commit, or return None if it has no commits."""
        log_dir = HadoopDirectory(spark, f"{path}/log")
        first_path = f"1/{_MANIFEST}"
        return (
            cls(spark, path, **json.loads(log_dir.read_text(first_path))["table"])
            if log_dir.exists(first_path)
            else None
        )

    def manifest(self) -> Manifest:
        """Return the current manifest. Versions are contiguous, so it is found by probing without listing the log."""
        cached = self._newest_seen
        version, step = cached.version, 1
        while step:
            if self._log.exists(f"{version + step}/{_MANIFEST}"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached.version:
            self._newest_seen = cached = self._manifest_of(version)
        return cached

    def is_empty(self) -> bool:
        """Return whether the table has no parts. Deleted rows that are still stored count as data."""
        return not self.manifest().parts

    def progress(self, name: str) -> int:
        return self.manifest().progress.get(name, 0)

    def read(
        self,
        manifest: Manifest | None = None,
        source: str | None = None,
        tickers: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table version (the current one by default), optionally filtered by source or tickers.

        Later writes don't affect the result. A source with no changes to merge is read without a join.
        """
        parts = (manifest or self.manifest()).parts
        if source is not None:
            parts = [
                part
                for part in parts
                if part.source in (None, source if source in SOURCES else _OTHER_SOURCE)
            ]
        source_filter = "true" if source is None else is_one_of("source", [source])
        return self._live(self._merged(parts, tickers), source_filter)

    def all_versions(self) -> DataFrame:
        """Read all stored rows, including superseded ones. Nothing is merged, so filters push down to the scan."""
        return self._live(self._scan(self.manifest().parts))

    def no_rows(self) -> DataFrame:
        return empty_frame(self.spark, self.schema)

    def changes_since(self, version: int, manifest: Manifest) -> DataFrame:
        """Return the rows of `manifest` written after `version`, with deleted keys flagged by `_deleted`."""
        parts = []
        for part in manifest.parts:
            if (
                part.version > version
                or part.overrides
                and any(map(part.may_share_keys, parts))
            ):
                parts.append(part)
        changes_df = self._merged(parts).filter(
            f"{_row_version_expr(parts)} > {version}"
        )
        return changes_df.selectExpr(
            *self._fields.names, f"{DELETED_COLUMN} IS TRUE AS {DELETED_COLUMN}"
        )

    def written_since(self, version: int, manifest: Manifest) -> DataFrame:
        return self._live(self.changes_since(version, manifest))

    def adopt(self, path: str) -> None:
        """Initialize the table from existing Parquet data, which is read in place and never modified."""
        data_dir = HadoopDirectory(self.spark, path)
        if not self._publish(
            Manifest(
                1,
                (
                    Part(
                        uuid4().hex,
                        data_dir.uri,
                        False,
                        data_dir.size_bytes(),
                        version=1,
                    ),
                ),
            )
        ):
            raise LakeError(
                f"Only a new table can adopt data, and {self.path} has been written to."
            )

    def insert_absent(
        self, df: DataFrame, progress: Progress | None = None, expected_bytes: int = 0
    ) -> InsertResult:
        """Insert rows with new keys, leaving existing rows unchanged. A size estimate lets a bulk load be bucketed."""
        input_df = None

        def write_new_rows(manifest: Manifest) -> list[Part]:
            nonlocal input_df
            if not manifest.parts:
                return self._write_parts(df, False, expected_bytes)
            if input_df is None:
                input_df = materialize(df)
            return self._write_parts(
                anti_join(input_df, self.read(manifest), self.key),
                False,
                expected_bytes,
            )

        inserted_df = self._write(_INSERT, write_new_rows, progress).drop(
            DELETED_COLUMN
        )
        return InsertResult(inserted_df if input_df is None else input_df, inserted_df)

    def insert_derived(
        self, df: DataFrame, origin: DataFrame, expected_bytes: int = 0
    ) -> InsertResult:
        """Like `insert_absent`, for rows with the same keys as the stored table `origin`, which may have duplicates.

        `origin` is used to size the join, so `df` needs no materialization and keeps its partitioning by key.
        """
        was_empty = True

        def filter_new_rows(existing_df: DataFrame) -> DataFrame:
            nonlocal was_empty
            was_empty = self.is_empty()
            return (
                df
                if was_empty
                else df.join(
                    prune_for_join(origin, existing_df, self.key), self.key, "left_anti"
                )
            )

        inserted_df = self.insert(filter_new_rows, expected_bytes=expected_bytes)
        return InsertResult(
            inserted_df if was_empty else origin.select(*self.key).distinct(),
            inserted_df,
        )

    def insert(
        self,
        get_new_rows: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        expected_bytes: int = 0,
        is_gathered: bool = False,
    ) -> DataFrame:
        """Insert and return the rows `get_new_rows` computes from the existing ones. It must exclude existing keys.

        Set `is_gathered` to skip the shuffle when each task holds only a few of `buckets_for(expected_bytes)` buckets.
        """

        def write_new_rows(manifest: Manifest) -> list[Part]:
            return self._write_parts(
                get_new_rows(self.read(manifest)),
                False,
                expected_bytes,
                is_gathered=is_gathered,
            )

        return self._write(_INSERT, write_new_rows, progress).drop(DELETED_COLUMN)

    def buckets_for(self, size_bytes: int) -> int:
        return max(1, ceil(size_bytes / get_setting(self.spark, BUCKET_BYTES)))

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Insert or replace rows by key. A row with `_deleted` set to true deletes its key."""
        return self._live(
            self._write(_UPSERT, lambda manifest: self._write_parts(df, True), progress)
        )

    def update(
        self,
        compute_changes: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        tickers: Collection[str] | None = None,
    ) -> DataFrame:
        """Upsert changes computed from existing rows (optionally only `tickers`) and return them with `_deleted`."""

        def write_changes(manifest: Manifest) -> list[Part]:
            return self._write_parts(
                compute_changes(self.read(manifest, tickers=tickers)), True
            )

        return self._write(_UPDATE, write_changes, progress)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> DataFrame:
        """Replace all rows with the result of applying `transform` to them."""

        def write_transformed(manifest: Manifest) -> list[Part]:
            return self._write_parts(
                transform(self.read(manifest)), False, manifest.size_bytes
            )

        return self._write(_REWRITE, write_transformed, progress).drop(DELETED_COLUMN)

    def revise(
        self,
        transform: Callable[[DataFrame], DataFrame],
        needs_rewrite: Callable[[DataFrame], bool] = lambda df: True,
    ) -> None:
        """Like `rewrite`, for a row-wise `transform` that preserves keys.

        Bucketed rows keep their buckets and are not shuffled. Parts whose rows fail `needs_rewrite` are unchanged.
        """

        def rewrite_parts(manifest: Manifest) -> tuple[list[Part], list[Part]]:
            retained, written = list(manifest.parts), []
            for buckets, parts in _group_by_bucket_count(manifest.parts).items():
                if needs_rewrite(df := self._live(self._merged(parts))):
                    retained = [part for part in retained if part not in parts]
                    if buckets > 1:
                        written += self._write_parts(
                            transform(df),
                            False,
                            least_buckets=buckets,
                            is_gathered=True,
                        )
                    else:
                        written += self._write_parts(
                            transform(df), False, sum(part.size_bytes for part in parts)
                        )
            return retained, written

        self._commit(_REWRITE, rewrite_parts)

    def compact(self) -> None:
        """Compact each source into one part, bucketed by ticker, so that reads have no changes to merge."""
        least_buckets = _COMPACTED_BUCKETS if "ticker" in self.key else 1

        def compact_parts(manifest: Manifest) -> tuple[list[Part], list[Part]]:
            parts_to_compact = [
                part
                for part in manifest.parts
                if part.buckets < least_buckets
                or sum(map(part.may_share_keys, manifest.parts)) > 1
            ]
            return self._folded(manifest, parts_to_compact, least_buckets)

        self._commit(_COMPACTION, compact_parts)

    def unlisted_parts(self) -> list[str]:
        """List directories the current version doesn't reference. They can be deleted while no job uses the table."""
        table = HadoopDirectory(self.spark, self.path)
        paths = (
            path
            for name in table.names("parts")
            for path in _list_source_partitions(table, name)
        )
        return [
            f"{table.uri}/{path}"
            for path in sorted(
                set(paths) - {part.path for part in self.manifest().parts}
            )
        ]

    def _write(
        self,
        kind: str,
        write_fn: Callable[[Manifest], list[Part]],
        progress: Progress | None,
    ) -> DataFrame:
        while kind != _REWRITE and _select_parts_to_compact(self.manifest().parts):
            self._commit(
                _COMPACTION,
                lambda manifest: self._folded(
                    manifest, _select_parts_to_compact(manifest.parts)
                ),
            )
        retain_parts = kind != _REWRITE
        written = self._commit(
            kind,
            lambda base: (base.parts if retain_parts else (), write_fn(base)),
            progress,
        )
        return self._scan(written).drop(_PART, _VERSION)

    def _commit(
        self,
        kind: str,
        prepare: Callable[[Manifest], tuple],
        progress: Progress | None = None,
    ) -> list[Part]:
        """Commit the retained and written parts returned by `prepare`, using optimistic concurrency control.

        An upsert doesn't depend on existing rows, so it is always applied last. Any other write is ordered before
        concurrent upserts, discards concurrent compactions, and is recomputed after any other concurrent commit.
        """
        base = self.manifest()
        retained, written = prepare(base)
        for _ in range(_MAX_ATTEMPTS):
            head = self.manifest()
            if kind == _UPSERT:
                base, retained = head, head.parts
            concurrent = list(
                map(self._manifest_of, range(base.version + 1, head.version + 1))
            )
            if any(other.kind not in (_UPSERT, _COMPACTION) for other in concurrent):
                base = head
                retained, written = prepare(base)
                continue
            offsets = {**head.progress, **(progress or {})}
            if (
                not written
                and tuple(retained) == base.parts
                and offsets == head.progress
            ):
                return written
            version, settled = head.version + 1, head.settled
            if kind == _REWRITE:
                settled = version
            elif kind == _COMPACTION and not any(part.overrides for part in written):
                settled = max(
                    settled,
                    *(
                        part.version * part.overrides
                        for part in base.parts
                        if part not in retained
                    ),
                )
            new_parts = [
                replace(part, version=part.version or version) for part in written
            ]
            concurrent_parts = [
                part
                for other in concurrent
                for part in other.parts
                if part.version == other.version
            ]
            if self._publish(
                Manifest(
                    version,
                    (*retained, *new_parts, *concurrent_parts),
                    offsets,
                    kind,
                    settled,
                )
            ):
                return written
        raise WriteConflictError(
            f"Gave up writing to {self.path} after {_MAX_ATTEMPTS} attempts."
        )

    def _folded(
        self, manifest: Manifest, parts: list[Part], least_buckets: int = 1
    ) -> tuple[list[Part], list[Part]]:
        """Compact the newest parts of some sources into one per source, preserving row versions for `changes_since`."""
        retained = [part for part in manifest.parts if part not in parts]
        if not parts:
            return retained, []
        overrides = any(
            part.overrides and any(map(part.may_share_keys, retained)) for part in parts
        )
        df = with_sql_columns(
            self._merged(parts), **{_VERSION: _row_version_expr(parts)}
        )
        df = df if overrides else df.filter(f"{DELETED_COLUMN} IS NOT TRUE")
        written = self._write_parts(
            df, overrides, sum(part.size_bytes for part in parts), least_buckets
        )
        return retained, [
            replace(part, version=max(old.version for old in parts)) for part in written
        ]

    def _write_parts(
        self,
        df: DataFrame,
        overrides: bool,
        size_bytes: int = 0,
        least_buckets: int = 0,
        is_gathered: bool = False,
    ) -> list[Part]:
        """Write a part for each source that has rows.

        Data that fits one bucket is written as is, unless `least_buckets` is set. Otherwise it is shuffled, if needed,
        and sorted. Adaptive query execution splits skewed ticker buckets across several tasks.
        """
        name, buckets = uuid4().hex, max(least_buckets, self.buckets_for(size_bytes))
        source = (
            f"IF(source IN {SOURCES}, source, '{_OTHER_SOURCE}')"
            if "source" in self.key
            else f"'{_OTHER_SOURCE}'"
        )
        defaults = {DELETED_COLUMN: "false", _VERSION: "CAST(NULL AS BIGINT)"}
        metadata_cols = (
            col if col in df.columns else f"{value} AS {col}"
            for col, value in defaults.items()
        )
        df = df.selectExpr(
            *self._typed_columns,
            *metadata_cols,
            f"'{name}' AS {_PART}",
            f"{source} AS _source",
        )
        partition_cols = ["_source"]
        if buckets > 1 and "ticker" in self.key:
            partition_cols.append("_bucket")
            df = with_sql_columns(df, _bucket=f"{TICKER_HASH} % {buckets}")
            df = df if is_gathered else df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(*partition_cols, *self._order)
        elif least_buckets:
            df = df.repartitionByRange(buckets, *self._order).sortWithinPartitions(
                *partition_cols, *self._order
            )
        write_parquet(
            df, f"{self.path}/parts/{name}", *partition_cols, compression="zstd"
        )
        table, buckets = HadoopDirectory(self.spark, self.path), (
            buckets if "_bucket" in partition_cols else 1
        )
        paths = _list_source_partitions(table, name)
        return [
            Part(
                name,
                path,
                overrides,
                table.size_bytes(path),
                path.partition("=")[2],
                buckets,
            )
            for path in paths
        ]

    def _merged(
        self, parts: Sequence[Part], tickers: Collection[str] | None = None
    ) -> DataFrame:
        """Return the latest row for each key in `parts`, including tombstones."""
        deltas = [part for part in parts if part.overrides]
        affected = [
            part
            for part in parts
            if not part.overrides and any(map(part.may_share_keys, deltas))
        ]
        unaffected = [part for part in parts if part not in deltas + affected]
        if not deltas:
            return self._scan(parts, tickers)
        rank = f"coalesce(array_position(array({', '.join(repr(part.name) for part in parts)}), {_PART}), 0)"
        delta_df = self._scan(deltas, tickers)
        dfs = [
            (
                first_per_key(delta_df, self.key, f"{rank} DESC")
                if len({p.name for p in deltas}) > 1
                else delta_df
            )
        ]
        if affected:
            old_df, new_df = (
                with_sql_columns(df, _place=rank)
                for df in (self._scan(affected, tickers), delta_df)
            )
            is_overridden = " AND ".join(
                [*(f"old.{k} = new.{k}" for k in self.key), "old._place < new._place"]
            )
            dfs.append(
                old_df.alias("old")
                .join(new_df.alias("new"), expr(is_overridden), "left_anti")
                .drop("_place")
            )
        if unaffected:
            dfs.append(self._scan(unaffected, tickers))
        return reduce(DataFrame.unionByName, reversed(dfs))

    def _live(self, df: DataFrame, condition: str = "true") -> DataFrame:
        return df.filter(f"{DELETED_COLUMN} IS NOT TRUE AND {condition}").drop(
            _PART, _VERSION, DELETED_COLUMN
        )

    def _scan(
        self, parts: Sequence[Part], tickers: Collection[str] | None = None
    ) -> DataFrame:
        paths = [path for part in parts for path in self._folders(part, tickers)]
        schema = f"{self.schema}, {_PART} STRING, {_VERSION} BIGINT, {DELETED_COLUMN} BOOLEAN"
        if not paths:
            return empty_frame(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        df = (
            df
            if any(part.overrides for part in parts)
            else df.withColumn(DELETED_COLUMN, lit(False))
        )
        return df if tickers is None else df.filter(is_one_of("ticker", tickers))

    def _folders(self, part: Part, tickers: Collection[str] | None) -> list[str]:
        path = part.path if part.source is None else f"{self.path}/{part.path}"
        if tickers is None or part.buckets == 1:
            return [path]
        bucket_dirs = {
            f"_bucket={crc32(ticker.encode()) % part.buckets}" for ticker in tickers
        }
        return [
            f"{path}/{bucket}"
            for bucket in filter(
                HadoopDirectory(self.spark, path).exists, sorted(bucket_dirs)
            )
        ]

    def _manifest_of(self, version: int) -> Manifest:
        data = json.loads(self._log.read_text(f"{version}/{_MANIFEST}"))["manifest"]
        return Manifest(
            **data | {"parts": tuple(Part(**part) for part in data["parts"])}
        )

    def _publish(self, manifest: Manifest) -> bool:
        """Try to commit by renaming a temporary directory to the version number. An existing manifest is preserved."""
        temp_dir = f"_{uuid4().hex}"
        table = {"schema": self.schema, "key": self.key, "order": self._order}
        text = json.dumps(
            {"manifest": asdict(manifest), "table": table, "writer": temp_dir}, indent=1
        )
        self._log.write_text(f"{temp_dir}/{_MANIFEST}", text)
        renamed = self._log.rename(temp_dir, str(manifest.version))
        return (
            renamed and self._log.read_text(f"{manifest.version}/{_MANIFEST}") == text
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _typed_columns(self) -> list[str]:
        return [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._fields
        ]

    @cached_property
    def _log(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/log")


def _list_source_partitions(table: HadoopDirectory, name: str) -> list[str]:
    return [
        f"parts/{name}/{entry}"
        for entry in sorted(table.names(f"parts/{name}"))
        if entry.startswith("_source=")
    ]


def _row_version_expr(parts: Sequence[Part]) -> str:
    """Build SQL for a row's version: its own if compacted, else its part's, or 1 for adopted rows with no part name."""
    cases = "".join(
        f"IF({_PART} = '{part.name}', {part.version}L, NULL), " for part in parts
    )
    return f"coalesce({_VERSION}, {cases}1L)"


def _group_by_bucket_count(parts: Sequence[Part]) -> dict[int, list[Part]]:
    """Group parts by bucket count at read time. Parts that need merging lose their bucketing and count as one bucket."""
    groups = {}
    for part in parts:
        needs_merge = any(
            other.overrides and other.may_share_keys(part) for other in parts
        )
        groups.setdefault(1 if needs_merge else part.buckets, []).append(part)
    return groups


def _select_parts_to_compact(parts: Sequence[Part]) -> list[Part]:
    """Select the newest parts of a source that has too many, stopping at a part larger than their combined size.

    Data is thus only rewritten with a similar amount of other data, keeping compaction cost close to write cost.
    """
    candidates = max(
        ([other for other in parts if other.source == part.source] for part in parts),
        key=len,
        default=[],
    )
    if len(candidates) < MAX_PARTS:
        return []
    start = MAX_PARTS // 2
    while start and candidates[start - 1].size_bytes <= sum(
        part.size_bytes for part in candidates[start:]
    ):
        start -= 1
    return candidates[start:]
