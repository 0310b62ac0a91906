"""A partitioned Parquet table with atomic batch writes whose cost scales with the batch size.

Each batch is written as a new layer in the affected partitions, then committed by publishing a
small versioned file listing the active layers. Changes are not visible until that file exists.
A partition's layers are merged on read, and compacted once the smaller ones add up to the size of
the largest, so a row is rewritten only when its layer doubles. Only one job may write at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetide.errors import InputError
from ridetide.functions.columns import any_of
from ridetide.schemas import create_empty_df
from ridetide.sources.storage import Location

KEY_BUCKETS = 16
LAYERS_PER_MERGE = 8

_PARTITION = "partition"
_KEY_RANGES = 32

MergeFunction = Callable[[DataFrame], DataFrame]
# Maps partition -> layer path -> size in bytes, with layers ordered oldest first.
Layers = dict[str, dict[str, int]]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is; the merge function for tables whose batches never share a key."""
    return rows


def partition_by_month(time: str) -> Column:
    """Partition by the year and month of a timestamp column, e.g. 201709."""
    return F.year(time) * 100 + F.month(time)


def partition_by_quarter(time: str) -> Column:
    """Partition by the year and quarter of a timestamp column, e.g. 20173."""
    return F.year(time) * 10 + F.quarter(time)


def partition_by_bucket(key: str) -> Column:
    """Partition by the hash of a key column."""
    return F.pmod(F.xxhash64(key), KEY_BUCKETS)


@dataclass(frozen=True)
class Commit:
    """A table snapshot and the id of the batch that produced it."""

    version: int = 0
    batch_id: int | None = None
    layers: Layers = field(default_factory=dict)


class StoredTable:
    """A fixed-schema table stored under ``folder`` and partitioned by an integer expression.

    ``resolve`` reduces rows to one per key, using a sum or selection that must be associative and
    commutative. Files are sorted by the first column, an integer id, as :meth:`read_for` expects.

    Write methods take an optional ``batch_id`` for idempotency. Structured Streaming replays its
    last batch after a restart, so a batch with the last commit's id is a no-op. Disabling
    ``rebalance`` avoids a shuffle, but every task then writes a file to each partition it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition: Column,
        resolve: MergeFunction = unchanged,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._partition = partition.cast("string")
        self._resolve = resolve
        self._known_commit = Commit()
        self._own_folders: dict[str, Location] = {}

    def last_commit(self) -> Commit:
        """Return the latest commit, found by exponential search over version numbers."""
        version, step = self._known_commit.version, 1
        while self._commit_file(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._commit_file(version + step).exists()
        if version > self._known_commit.version:
            self._known_commit = Commit(
                **json.loads(self._commit_file(version).read_text())
            )
        return self._known_commit

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot of all or selected partitions, isolated from later batches."""
        layers = self.last_commit().layers
        selected_layers = [
            layers.get(name, {})
            for name in (layers if partitions is None else partitions)
        ]
        single_layer_df = self._scan(
            path for paths in selected_layers if len(paths) == 1 for path in paths
        )
        multi_layer_df = self._scan(
            path for paths in selected_layers if len(paths) > 1 for path in paths
        )
        return single_layer_df.unionByName(self._resolve(multi_layer_df))

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match ``batch_df`` on partition and id.

        A bounded number of ranges covering the batch's ids is pushed down for data skipping.
        """
        if not self.last_commit().layers:
            return self.read()
        key = F.col(self.schema.names[0])
        min_key, max_key, partitions = batch_df.agg(
            F.min(key), F.max(key), F.collect_set(self._partition)
        ).first()
        if min_key is None:
            return self.read([])
        range_bucket = F.floor(key / ((max_key - min_key) // _KEY_RANGES + 1))
        ranges = batch_df.groupBy(range_bucket).agg(F.min(key), F.max(key)).collect()
        return self.read(partitions).filter(
            any_of(key.between(lower, upper) for _, lower, upper in ranges)
        )

    def append(
        self, batch_df: DataFrame, batch_id: int | None = None, rebalance: bool = True
    ) -> Commit:
        """Append a batch that has one row per key, without looking up existing rows."""
        if self.has_applied(batch_id):
            return self.last_commit()
        write = self._write if rebalance else self._write_as_given
        base = self.last_commit()
        new_layers = write(batch_df)
        changes = {
            name: base.layers.get(name, {}) | layer
            for name, layer in new_layers.items()
        }
        return self._merge_layers(self._commit(base, changes, batch_id))

    def replace(
        self,
        partitions: Iterable[str],
        rows: DataFrame,
        batch_id: int | None = None,
        rebalance: bool = True,
    ) -> Commit:
        """Overwrite the given partitions with their matching ``rows``, clearing any with none."""
        if self.has_applied(batch_id):
            return self.last_commit()
        base = self.last_commit()
        cleared_partitions = dict.fromkeys(partitions, {})
        write = self._write if rebalance else self._write_as_given
        new_layers = write(rows.filter(self._partition.isin(list(cleared_partitions))))
        return self._commit(base, cleared_partitions | new_layers, batch_id)

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether this batch made the last commit. Raise if it is older (lost checkpoint)."""
        last_batch_id = self.last_commit().batch_id
        if batch_id is None or last_batch_id is None:
            return False
        if batch_id < last_batch_id:
            raise InputError(
                f"{self.folder} is at batch {last_batch_id} but was offered batch {batch_id}; "
                "the stream does not have the checkpoint that this table was built with"
            )
        return batch_id == last_batch_id

    def unused_folders(self) -> list[str]:
        """List unreferenced folders of compacted, overwritten or uncommitted batches of any run."""
        layers = self.last_commit().layers.values()
        active_folders = {path.split("/")[1] for paths in layers for path in paths}
        all_folders = Location(self.spark, f"{self.folder}/data").names()
        return [
            f"{self.folder}/data/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def expire_own_folders(self) -> list[str]:
        """Delete the unreferenced folders written by this instance.

        Call this between batches, after all scans of earlier snapshots have finished.
        """
        expired = [path for path in self.unused_folders() if path in self._own_folders]
        for path in expired:
            self._own_folders.pop(path).remove_own_folder()
        return expired

    def _merge_layers(self, base: Commit) -> Commit:
        to_compact = {
            name: paths
            for name, sizes in base.layers.items()
            if (paths := _select_layers_to_compact(sizes))
        }
        if not to_compact:
            return base
        compacted = self._write(
            self._resolve(self._scan(p for paths in to_compact.values() for p in paths))
        )
        changes = {
            name: {
                path: size
                for path, size in base.layers[name].items()
                if path not in paths
            }
            | compacted[name]
            for name, paths in to_compact.items()
        }
        return self._commit(base, changes, base.batch_id)

    def _scan(self, layers: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{path}" for path in layers]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> Layers:
        """Write to a new folder. Rebalancing splits large partitions and coalesces small ones."""
        partitioned_df = rows.withColumn(_PARTITION, self._partition)
        return self._write_as_given(partitioned_df.hint("rebalance", _PARTITION))

    def _write_as_given(self, rows: DataFrame) -> Layers:
        path = f"data/{uuid.uuid4().hex}"
        folder = Location(self.spark, f"{self.folder}/{path}")
        folder.make_folder()
        (
            rows.select(*self.schema.names, self._partition.alias(_PARTITION))
            .sortWithinPartitions(_PARTITION, self.schema.names[0])
            .write.parquet(
                f"{self.folder}/{path}", mode="append", partitionBy=_PARTITION
            )
        )
        self._own_folders[f"{self.folder}/{path}"] = folder
        prefix = f"{_PARTITION}="
        return {
            name.removeprefix(prefix): {f"{path}/{name}": folder.size_of(name)}
            for name in folder.names()
            if name.startswith(prefix)
        }

    def _commit(self, base: Commit, changes: Layers, batch_id: int | None) -> Commit:
        layers = {
            name: paths for name, paths in (base.layers | changes).items() if paths
        }
        commit = Commit(base.version + 1, batch_id, layers)
        self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))
        self._known_commit = commit
        return commit

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/commits/{version:010d}.json")


def _select_layers_to_compact(sizes: dict[str, int]) -> list[str]:
    """Return the longest run of newest layers eligible for compaction.

    A run needs at least ``LAYERS_PER_MERGE`` layers, none larger than half their total size.
    """
    paths = list(sizes)
    while len(paths) >= LAYERS_PER_MERGE:
        if 2 * max(map(sizes.get, paths)) <= sum(map(sizes.get, paths)):
            return paths
        del paths[0]
    return []
