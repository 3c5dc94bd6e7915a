"""Idempotent appends and upserts on plain Parquet.

Each batch is written to its own directory and is committed only once its marker file exists. Readers
therefore never see partial writes, and replayed batches are detected by name.
Stored files are never modified or deleted. Concurrent writers are not supported.
"""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from riskframe.execution import get_parallelism
from riskframe.sources import storage

REVISION = "revision"

_BUCKET = "bucket"
_MAX_BUCKETS = 1_024


@dataclass
class RevisionTable:
    """A versioned table whose batches are upserted if `keys` is set and appended otherwise.

    Upserts are merge-on-read: only changed rows are written, and readers take the latest version per key.
    To keep reads fast, every 16th write compacts the previous 15, every 256th the previous 255, and so on
    in powers of `fan_in`. Each row is thus rewritten only a few times, and the first batch is never rewritten.

    With `bucket_by`, files are partitioned by a hash of that column and by `partition_by`, and sorted within
    partitions, so that `versions_for` reads only the buckets a batch can affect. The bucket count is fixed
    at the first commit. Each instance caches the latest commit and refreshes it only after its own commits.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    fan_in: int = 16
    bucket_by: str | None = None
    partition_by: Sequence[str] = ()

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return storage.matches_any(
            self.spark, f"{self.path}/commits/*-{_hash_delivery_name(batch_name)}-*"
        )

    def revision_count(self) -> int:
        """Return the number of committed batches."""
        return _parse_revision_number(self._head["live"][-1]) + 1 if self._head else 0

    def commit(
        self, batch_name: str, df: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Commit `df`, which must have at most one row per key. Do nothing if the batch is already committed."""
        if self.has(batch_name):
            return
        revision, compaction_span = self.revision_count(), 1
        while revision and revision % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        live_dirs = self._last_commit()["live"] if revision else []
        retained_dirs = [
            name
            for name in live_dirs
            if _parse_revision_number(name) <= revision - compaction_span
        ]
        df = df.withColumn(REVISION, lit(revision))
        if dirs_to_compact := live_dirs[len(retained_dirs) :]:
            df = df.unionByName(self._scan(dirs_to_compact))
            df = self.newest(df) if self.keys else df

        # Write each attempt to a unique directory so that nothing is ever overwritten.
        name = (
            f"{revision:010d}-{_hash_delivery_name(batch_name)}-{uuid.uuid4().hex[:12]}"
        )
        num_buckets = (
            self._head.get("buckets")
            if revision
            else self.bucket_by and min(get_parallelism(self.spark), _MAX_BUCKETS)
        )
        self._writer(df, num_buckets).parquet(f"{self.path}/data/{name}")
        manifest = {
            "delivery": batch_name,
            "notes": notes,
            "live": [*retained_dirs, name],
            "schema": df.schema.jsonValue(),
        }
        storage.write_json(
            self.spark,
            f"{self.path}/data/{name}/_about.json",
            manifest | {"buckets": num_buckets},
        )
        storage.write_text(self.spark, f"{self.path}/commits/{name}", "")
        del self._head

    def read(self) -> DataFrame:
        """Return the current snapshot, with the `revision` that last changed each row."""
        base_dir, *delta_dirs = self._last_commit()["live"]
        if not (self.keys and delta_dirs):
            return self.versions()
        changed_df = self._scan(delta_dirs)
        unchanged_df = self._scan([base_dir]).join(
            changed_df, list(self.keys), "left_anti"
        )
        return self.newest(changed_df).unionByName(unchanged_df)

    def versions(self) -> DataFrame:
        """Return current and superseded rows. Filter them before calling `newest` to avoid a full-table shuffle."""
        return self._scan(self._last_commit()["live"])

    def versions_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return `versions`, pruned to the buckets that the `bucket_by` values in `lookup_df` hash to."""
        manifest = self._last_commit()
        if not manifest.get("buckets"):
            return self.versions()
        bucket_ids = lookup_df.agg(
            collect_set(self._bucket(manifest["buckets"]))
        ).first()[0]
        return self._scan(manifest["live"], col(_BUCKET).isin(bucket_ids))

    def newest(self, versions: DataFrame) -> DataFrame:
        """Deduplicate `versions` to the latest revision per key. Each key has at most a few dozen versions."""
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(REVISION))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def notes(self) -> dict | None:
        """Return the notes stored with the latest commit."""
        return self._last_commit()["notes"]

    @cached_property
    def _head(self) -> dict | None:
        commit_name = storage.get_last_entry_name(self.spark, f"{self.path}/commits")
        return commit_name and storage.read_json(
            self.spark, f"{self.path}/data/{commit_name}/_about.json"
        )

    def _last_commit(self) -> dict:
        if self._head is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return self._head

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(col(self.bucket_by).cast("string")), num_buckets).cast(
            "int"
        )

    def _writer(self, df: DataFrame, num_buckets: int | None) -> DataFrameWriter:
        if not num_buckets:
            return df.write
        # Rebalance to limit the number of files per partition while still splitting skewed buckets.
        partition_cols = [_BUCKET, *self.partition_by]
        rebalanced_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
            "rebalance", *map(col, partition_cols)
        )
        return rebalanced_df.sortWithinPartitions(
            *partition_cols, self.bucket_by
        ).write.partitionBy(*partition_cols)

    def _scan(
        self, dir_names: Sequence[str], bucket_filter: Column | None = None
    ) -> DataFrame:
        manifest = self._last_commit()
        paths = [f"{self.path}/data/{name}" for name in dir_names]
        schema = StructType.fromJson(manifest["schema"])
        if not manifest.get("buckets"):
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_BUCKET, IntegerType())])
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df), map(reader.parquet, paths)
        )
        return (
            combined_df if bucket_filter is None else combined_df.filter(bucket_filter)
        ).select(*schema.names)


def _hash_delivery_name(batch_name: str) -> str:
    return hashlib.sha256(batch_name.encode()).hexdigest()[:24]


def _parse_revision_number(name: str) -> int:
    return int(name.partition("-")[0])
