"""Upserts and deletes on plain Parquet, for incrementally updated tables."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from recprep.functions.columns import total
from recprep.operators.skew import skew_join, split_by_bloom_filter
from recprep.runtime import (
    SizedFrame,
    disable_union_output_partitioning,
    create_literal_df,
    materialize_with_size,
)
from recprep.sources import files

BUCKETS_SETTING = "spark.recprep.tableBuckets"
DEFAULT_BUCKETS = 8
COMPACT_EVERY = 8

_SNAPSHOT = "snapshot"
_DELTA = "delta"
_COMMIT_PATTERN = re.compile(rf"(\d+)-({_SNAPSHOT}|{_DELTA})")
_DELETED = "_deleted"
_VERSION = "_version"
_BUCKET = "key_bucket"


class KeyedTable:
    """A merge-on-read table consisting of a full snapshot and subsequent versioned deltas.

    A merge writes only the changed rows to a new directory, then publishes the version with a
    commit marker. A failure before the marker is written leaves the table unchanged. Commits are
    idempotent per version, so streaming batches can be replayed safely. The table assumes a
    single writer, and keys must not be null.

    The snapshot is hash-partitioned into buckets by the first key column, so key lookups read only
    the matching buckets. After ``compact_every`` deltas, the changes are compacted into the
    affected buckets. Time travel is supported back to the second most recent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int | None = None,
    ):
        disable_union_output_partitioning(spark)
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = schema
        self._compact_every = compact_every or COMPACT_EVERY
        self._empty = create_literal_df(spark, [], schema)
        self._made_here: set[str] = set()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return max((version for version, _ in self._commits()), default=-1)

    def read(
        self, as_of: int | None = None, only: SizedFrame | None = None
    ) -> DataFrame:
        """Read the table as of a version, defaulting to the latest.

        ``only`` is a key filter containing some or all of the key columns. It is applied to the
        snapshot and deltas before they are merged.
        """
        return self._combine(*self._files(as_of, only), only)

    def inserted(self, as_of: int, key_filter: SizedFrame) -> DataFrame:
        """Read a superset of the rows matching ``key_filter``. Valid only for append-only tables.

        Uses a Bloom filter to avoid a shuffle, so the result may include false positives. Rows
        merged in multiple versions are not deduplicated.
        """
        buckets, deltas = self._files(as_of, key_filter)
        df = self._combine(buckets, [], None)
        if deltas:
            df = df.union(self._changes(deltas).select(df.columns))
        return split_by_bloom_filter(
            df, key_filter, [key for key in self.keys if key in key_filter.rows.columns]
        )[0]

    def _files(
        self, as_of: int | None, only: SizedFrame | None
    ) -> tuple[list[str], list[int]]:
        """Return the bucket paths and delta versions that may contain the keys as of a version."""
        snapshot, deltas = self._live(as_of)
        num_buckets, buckets = self._buckets(snapshot)
        if buckets and only is not None and self.keys[0] in only.rows.columns:
            buckets = {
                n: buckets[n]
                for n in self._touched(only.rows, num_buckets)
                if n in buckets
            }
        return list(buckets.values()), deltas

    def _combine(
        self, buckets: list[str], deltas: list[int], only: SizedFrame | None
    ) -> DataFrame:
        df = self._open(buckets, self._schema, only) if buckets else self._empty
        if deltas:
            changes = self._changes(deltas, only)
            if buckets:
                changed_keys = materialize_with_size(changes.select(self.keys))
                candidate_df, unchanged_df = split_by_bloom_filter(
                    df, changed_keys, self.keys
                )
                df = unchanged_df.unionByName(
                    skew_join(candidate_df, changed_keys, self.keys, "left_anti")
                )
            is_current = ~col(_DELETED)
            if len(deltas) > 1:
                is_current &= col(_VERSION) == F.max(_VERSION).over(
                    Window.partitionBy(self.keys)
                )
            upserts = changes.withColumn("_stands", is_current).filter("_stands")
            df = df.union(upserts.select(df.columns))
        return df.select(self._empty.columns)

    def changed_keys(self, since: int) -> SizedFrame:
        """Return the keys upserted or deleted after version ``since``, possibly with duplicates."""
        deltas = [
            version
            for version, kind in self._commits()
            if version > since and kind == _DELTA
        ]
        return materialize_with_size(
            (self._changes(deltas) if deltas else self._empty).select(self.keys)
        )

    def create(self, rows: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot, which may contain multiple rows per key."""
        if self.version >= 0:
            raise FileExistsError(f"{self.path} already holds a table")
        self._write_snapshot(
            rows.select(self._empty.columns), version, *self._buckets(None)
        )

    def merge(
        self,
        changes: DataFrame,
        deleted: Column | bool = False,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert or delete the keys in ``changes``, which must have one row per key.

        An upsert replaces all existing rows for its key. Returns the version's upserted rows,
        read back from the delta files.
        """
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            deleted_col = coalesce(lit(deleted), lit(False)).alias(_DELETED)
            version_col = lit(version).cast("long").alias(_VERSION)
            name = _commit_name(version, _DELTA)
            delta_df = changes.select(*self._empty.columns, deleted_col, version_col)
            delta_df.write.parquet(f"{self.path}/{name}", mode="overwrite")
            files.write_text(self.spark, f"{self.path}/commits/{name}", "")
            self._made_here.add(name)
            if len(self._live(version)[1]) >= self._compact_every:
                self._compact(version)
        return (
            self._changes([version]).filter(~col(_DELETED)).select(self._empty.columns)
        )

    def add(
        self, increments: DataFrame, version: int, deleted: Column | bool = False
    ) -> DataFrame:
        """Apply increments to a table of counters, treating missing keys and columns as 0.

        ``deleted`` is evaluated against the updated totals. Returns the keys in ``increments``,
        with ``old_<name>`` and ``new_<name>`` values for each of its counter columns.
        """
        sized_increments = materialize_with_size(increments)
        existing_df = self.read(version - 1, only=sized_increments)
        sum_exprs = [
            total(name).alias(name)
            for name in existing_df.columns
            if name not in self.keys
        ]
        combined_df = existing_df.unionByName(
            sized_increments.rows, allowMissingColumns=True
        )
        self.merge(combined_df.groupBy(self.keys).agg(*sum_exprs), deleted, version)

        delta_df = self._changes([version])
        counter_cols = []
        for name in increments.drop(*self.keys).columns:
            counter_cols.append(
                (delta_df[name] - sized_increments.rows[name]).alias(f"old_{name}")
            )
            counter_cols.append(delta_df[name].alias(f"new_{name}"))
        return delta_df.join(sized_increments.lookup, self.keys).select(
            *self.keys, *counter_cols
        )

    def superseded(self) -> list[str]:
        """List the directories under ``path`` that no retained version references.

        Each instance deletes only the superseded directories that it wrote. Any left over from
        earlier runs must be cleaned up by a retention job.
        """
        commits = self._commits()
        snapshots = [version for version, kind in commits if kind == _SNAPSHOT]
        if len(snapshots) < 2:
            return []
        snapshot_dirs = [
            set(self._buckets(version)[1].values()) for version in snapshots
        ]
        deltas = (version for version, kind in commits if kind == _DELTA)
        expired_delta_dirs = {
            _commit_name(version, _DELTA)
            for version in deltas
            if version <= snapshots[-2]
        }
        return sorted(
            expired_delta_dirs.union(*snapshot_dirs[:-2]).difference(
                *snapshot_dirs[-2:]
            )
        )

    def _commits(self) -> list[tuple[int, str]]:
        names = files.list_names(self.spark, f"{self.path}/commits")
        return [
            (int(match[1]), match[2])
            for match in map(_COMMIT_PATTERN.fullmatch, names)
            if match
        ]

    def _live(self, as_of: int | None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot version and subsequent delta versions, up to ``as_of``."""
        commits = [
            commit for commit in self._commits() if as_of is None or commit[0] <= as_of
        ]
        snapshot = max(
            (version for version, kind in commits if kind == _SNAPSHOT), default=None
        )
        return snapshot, [v for v, _ in commits if snapshot is None or v > snapshot]

    def _buckets(self, snapshot: int | None) -> tuple[int, dict[str, str]]:
        """Return a snapshot's bucket count and the directory of each non-empty bucket."""
        if snapshot is None:
            return int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))), {}
        marker_path = f"{self.path}/commits/{_commit_name(snapshot, _SNAPSHOT)}"
        num_buckets, buckets = json.loads(files.read_text(self.spark, marker_path))
        return num_buckets, buckets

    def _bucket(self, num_buckets: int) -> Column:
        key = col(self.keys[0]).cast(self._empty.schema[self.keys[0]].dataType)
        return pmod(xxhash64(key), lit(num_buckets)).alias(_BUCKET)

    def _touched(self, keys: DataFrame, num_buckets: int) -> list[str]:
        return [
            str(row[0])
            for row in keys.select(self._bucket(num_buckets)).distinct().collect()
        ]

    def _changes(
        self, versions: list[int], only: SizedFrame | None = None
    ) -> DataFrame:
        delta_schema = f"{self._schema}, {_DELETED} boolean, {_VERSION} bigint"
        return self._open(
            [_commit_name(version, _DELTA) for version in versions], delta_schema, only
        )

    def _open(
        self, directories: list[str], schema: str, only: SizedFrame | None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in directories)
        )
        if only is None:
            return df
        join_keys = [key for key in self.keys if key in only.rows.columns]
        candidate_df, _ = split_by_bloom_filter(df, only, join_keys)
        return skew_join(candidate_df, only, join_keys, "left_semi")

    def _compact(self, version: int) -> None:
        snapshot, deltas = self._live(version)
        num_buckets, buckets = self._buckets(snapshot)
        affected_bucket_ids = self._touched(self._changes(deltas), num_buckets)
        stale_buckets = [
            buckets.pop(bucket_id)
            for bucket_id in affected_bucket_ids
            if bucket_id in buckets
        ]
        self._write_snapshot(
            self._combine(stale_buckets, deltas, None), version, num_buckets, buckets
        )
        for name in self._made_here.intersection(self.superseded()):
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/{name}"
            )
            fs.delete(hadoop_path, True)
            self._made_here.remove(name)

    def _write_snapshot(
        self,
        rows: DataFrame,
        version: int,
        num_buckets: int,
        unchanged_buckets: dict[str, str],
    ) -> None:
        name = _commit_name(version, _SNAPSHOT)
        bucketed_df = rows.select("*", self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.write.partitionBy(_BUCKET).parquet(
            f"{self.path}/{name}", mode="overwrite"
        )
        written_buckets = {
            directory.removeprefix(f"{_BUCKET}="): f"{name}/{directory}"
            for directory in files.list_names(self.spark, f"{self.path}/{name}")
            if directory.startswith(_BUCKET)
        }
        manifest = json.dumps([num_buckets, unchanged_buckets | written_buckets])
        files.write_text(self.spark, f"{self.path}/commits/{name}", manifest)
        self._made_here.update(written_buckets.values())


def _commit_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"
