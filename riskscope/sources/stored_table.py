"""A Parquet table with atomic appends and upserts."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskscope.operators.picking import best_per_group
from riskscope.settings import DEFAULTS
from riskscope.sources import storage
from riskscope.sources.local import local_frame

# A bucket's segments, oldest first, as (directory relative to the table root, size in bytes).
type Pieces = list[tuple[str, int]]


class StoredTable:
    """A table made of immutable Parquet directories, called segments.

    A segment is visible only if the latest manifest in ``_commits`` lists it. The manifest is
    written last, so an interrupted commit leaves the table unchanged. Without a ``key``, commits
    append. With one, they upsert, unless the existing row has a higher ``version``.

    Keys are hashed into buckets, and the first commit fixes the bucket count. Write cost is
    proportional to the changed rows. Once a bucket exceeds ``compact_after`` segments, the newest
    are compacted into one, along with older segments not much larger than their combined size.
    Superseded segments are retained for active readers. Only one job may write at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        version: Sequence[str] = (),
        buckets: int = DEFAULTS.table_buckets,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.version = list(version)
        self.buckets = buckets if key else 1
        self.compact_after = compact_after
        self._lists_seen = 0

    def live_folders(self) -> list[str]:
        """Return the directories in the latest manifest. New reads use only these."""
        return [
            directory for segments in self._latest()[1] for directory, _ in segments
        ]

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._merged(self._latest()[1]).select(*self.schema.names)

    def commit(self, df: DataFrame, commit_id: int | None = None) -> bool:
        """Append or upsert rows. Keys must be unique and non-null. Empty input is a no-op.

        Streaming queries pass their batch id as ``commit_id``. An id at or below the latest
        committed id is a replay: ``df`` is not evaluated and ``False`` is returned.
        """
        next_commit_id, buckets = self._latest()
        if commit_id is not None and commit_id < next_commit_id:
            return False
        commit_id = next_commit_id if commit_id is None else commit_id
        commit_df = df.select(
            *self.schema.names, F.lit(commit_id).cast("long").alias("_commit")
        )
        added = self._write(commit_df, commit_id, len(buckets))
        if any(added):
            buckets = self._compacted(
                [old + new for old, new in zip(buckets, added)], commit_id
            )
            manifest = json.dumps({"number": commit_id, "buckets": buckets})
            storage.publish_text(
                self.spark, self._list_path(self._lists_seen), manifest
            )
        return True

    def _latest(self) -> tuple[int, list[Pieces]]:
        """Return the next commit id and each bucket's current segments.

        Manifests are numbered consecutively, so after the initial listing it is enough to probe
        for newer ones.
        """
        if not self._lists_seen:
            names = storage.list_names(self.spark, storage.join(self.path, "_commits"))
            indices = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._lists_seen = max(indices, default=0)
        while storage.exists(self.spark, self._list_path(self._lists_seen)):
            self._lists_seen += 1
        if not self._lists_seen:
            return 0, [[] for _ in range(self.buckets)]
        manifest = json.loads(
            storage.read_text(self.spark, self._list_path(self._lists_seen - 1))
        )
        return manifest["number"] + 1, manifest["buckets"]

    def _list_path(self, manifest_index: int) -> str:
        return storage.join(self.path, "_commits", f"{manifest_index:012d}.json")

    def _write(self, df: DataFrame, commit_id: int, num_buckets: int) -> list[Pieces]:
        """Write rows to a new directory and return each bucket's new segment, if any."""
        bucket = F.pmod(F.hash(F.lit(0), *self.key), F.lit(num_buckets))
        with storage.new_folder(self.spark, self.path, f"{commit_id:012d}") as output:
            df.withColumn("_bucket", bucket).write.partitionBy("_bucket").parquet(
                output.path
            )
            dirs = [
                f"{output.path.rpartition('/')[2]}/_bucket={n}"
                for n in range(num_buckets)
            ]
            sizes = [
                storage.size(self.spark, storage.join(self.path, name)) for name in dirs
            ]
            output.keep = any(sizes)
        return [
            [(directory, size)] if size else [] for directory, size in zip(dirs, sizes)
        ]

    def _compacted(self, buckets: list[Pieces], commit_id: int) -> list[Pieces]:
        starts = [self._fold_start(segments) for segments in buckets]
        to_compact = [segments[start:] for segments, start in zip(buckets, starts)]
        if not any(to_compact):
            return buckets
        compacted = self._write(self._merged(to_compact), commit_id, len(buckets))
        return [
            segments[:start] + new
            for segments, start, new in zip(buckets, starts, compacted)
        ]

    def _fold_start(self, segments: Pieces) -> int:
        """Return the index of the first segment to compact, or ``len(segments)`` if none."""
        if len(segments) <= self.compact_after:
            return len(segments)
        start = len(segments) - 2
        while start and segments[start - 1][1] <= 2 * sum(
            size for _, size in segments[start:]
        ):
            start -= 1
        return start

    def _merged(self, buckets: list[Pieces]) -> DataFrame:
        """Merge segments on read, joining only changed buckets and comparing only changed keys."""
        changed = [segments for segments in buckets if self.key and len(segments) > 1]
        unchanged = self._scan(
            seg for bucket in buckets if bucket not in changed for seg in bucket
        )
        if not changed:
            return unchanged
        base = self._scan(segments[0] for segments in changed)
        updates = self._scan(seg for segments in changed for seg in segments[1:])
        keys = updates.select(*self.key)
        if self.version:
            updates = updates.unionByName(base.join(keys, self.key, "left_semi"))
        if self.version or max(map(len, changed)) > 2:
            updates = best_per_group(updates, self.key, [*self.version, "_commit"])
        return unchanged.unionByName(
            base.join(keys, self.key, "left_anti")
        ).unionByName(updates)

    def _scan(self, segments: Iterable[tuple[str, int]]) -> DataFrame:
        schema = StructType([*self.schema]).add("_commit", "long")
        if paths := [storage.join(self.path, directory) for directory, _ in segments]:
            return self.spark.read.schema(schema).parquet(*paths)
        return local_frame(self.spark, [], schema)
