"""A versioned Parquet table used as a streaming sink.

Each batch writes new data files, then publishes a small manifest listing all of the table's files.
An interruption at any point therefore leaves the previous version intact. The listed files contain
exactly the table's rows, so a read is a plain scan. Files are never modified or deleted; data files
that the latest version does not list are not read again and may be expired.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, substring_index
from pyspark.sql.types import StructType

from tallyworks.session import materialize
from tallyworks.sources import files
from tallyworks.sources.errors import SourceError

# Once this many small files accumulate, the next batch compacts them into its own output.
_MOST_SMALL_FILES = 32
_SMALL_FILE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class _TableVersion:
    schema: dict
    keys: Sequence[str]
    batch_id: int = -1
    file_sizes: Mapping[str, int] = field(default_factory=dict)


class VersionedTable:
    """The latest version of the table at a stream's ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._version_count = self._count_versions()
        self._version = None
        if self._version_count:
            manifest = files.read_text(
                spark, self._version_path(self._version_count - 1)
            )
            self._version = _TableVersion(**json.loads(manifest))

    def ensure_created(self, schema: StructType, keys: Sequence[str] = ()) -> None:
        """Create an empty table if none exists. With ``keys``, it keeps one row per key."""
        if self._version is None:
            self._publish(_TableVersion(schema.toNullable().jsonValue(), list(keys)))
        elif StructType.fromJson(self._version.schema).names != schema.names:
            raise SourceError(f"{self._location} holds the table of a different stream")

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches."""
        if self._version is None:
            raise SourceError(f"No stream has been started at {self._location}")
        return self._scan(self._version.file_sizes)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed. A restart may replay the last batch."""
        if not 0 <= batch_id - self._version.batch_id <= 1:
            raise RuntimeError(
                f"The checkpoint at {self._location} is at batch {batch_id} but its table is at "
                f"batch {self._version.batch_id}; restore both, or start in a new location."
            )
        return batch_id == self._version.batch_id

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key, or append it if the table has no keys.

        Files are range-partitioned by key. Apart from small-file compaction, only files that
        contain one of the batch's keys are rewritten.
        """
        keys = self._version.keys
        sizes = self._version.file_sizes
        small_files = {name for name, size in sizes.items() if size < _SMALL_FILE_BYTES}
        files_to_rewrite = (
            small_files if len(small_files) >= _MOST_SMALL_FILES else set()
        )
        if keys:
            df = materialize(df)
            batch_keys = df.select(struct(*keys).alias("_key"))
            join_condition = struct(*keys) == col("_key")
            if sizes:
                matched_df = self._within_range_of(df).join(
                    batch_keys, join_condition, "left_semi"
                )
                files_to_rewrite |= {
                    name for (name,) in matched_df.select("_file").distinct().collect()
                }
            unchanged_df = self._scan(files_to_rewrite).join(
                batch_keys, join_condition, "left_anti"
            )
            df = unchanged_df.unionByName(df).orderBy(*keys)
        elif files_to_rewrite:
            df = self._scan(files_to_rewrite).unionByName(df).hint("rebalance")
        self._commit(
            df,
            batch_id,
            {name: sizes[name] for name in sizes.keys() - files_to_rewrite},
        )

    def replace_all(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, batch_id, {})

    def _within_range_of(self, df: DataFrame) -> DataFrame:
        """Return stored rows that could share a key with ``df``, using Parquet data skipping."""
        leading_key = col(self._version.keys[0])
        min_key, max_key = df.agg(F.min(leading_key), F.max(leading_key)).first()
        table_df = self.read().withColumn(
            "_file", substring_index("_metadata.file_path", "/", -2)
        )
        return table_df.filter(
            leading_key.isNull() | leading_key.between(min_key, max_key)
        )

    def _scan(self, file_names: Iterable[str]) -> DataFrame:
        paths = (f"{self._location}/data/{name}" for name in file_names)
        return self._spark.read.schema(
            StructType.fromJson(self._version.schema)
        ).parquet(*paths)

    def _commit(
        self, df: DataFrame, batch_id: int, retained_files: Mapping[str, int]
    ) -> None:
        folder = f"{self._location}/data/{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        sizes_by_path = files.file_sizes(self._spark, f"{folder}/part-*")
        added_files = {
            "/".join(path.split("/")[-2:]): size for path, size in sizes_by_path.items()
        }
        self._publish(
            replace(
                self._version,
                batch_id=batch_id,
                file_sizes={**retained_files, **added_files},
            )
        )

    def _publish(self, version: _TableVersion) -> None:
        manifest = json.dumps(asdict(version))
        files.write_text_atomically(
            self._spark, self._version_path(self._version_count), manifest
        )
        self._version, self._version_count = version, self._version_count + 1

    def _count_versions(self) -> int:
        """Count versions by exponential search, which relies on contiguous version numbers."""

        def is_missing(number: int) -> bool:
            return not files.exists(self._spark, self._version_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _version_path(self, number: int) -> str:
        return f"{self._location}/versions/{number:010d}.json"


def read_stream_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest snapshot of the table at ``location``, whether or not its stream is active."""
    return VersionedTable(spark, location).read()
