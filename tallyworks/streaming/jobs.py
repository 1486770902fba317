"""Streaming file sources and the jobs that write their results to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tallyworks.session import override_settings, apply_default_settings
from tallyworks.sources import files
from tallyworks.sources.conversion import CONVERSION_SETTINGS
from tallyworks.sources.csv_export import CsvExport
from tallyworks.streaming.store import VersionedTable

# State grows with the number of orders and customers, so default to on-disk RocksDB state with
# changelog checkpointing. Settings already on the session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class IngestOptions:
    """Ingestion options for a streaming job.

    Attributes:
        files_per_batch: Maximum files per source in a micro-batch. The rest go in later batches.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the job processes the
            available files and then stops, which suits scheduled runs.
        csv: Whether the input files are the source's raw CSV exports rather than Parquet.
        state_partitions: Number of state store partitions; defaults to the session's shuffle
            partitions. It cannot change after the first start, so size it for future growth.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    csv: bool = False
    state_partitions: int | None = None


class StreamingJob:
    """One or more streaming queries that together maintain the table at ``location``.

    Most jobs are a single query. Work that Spark cannot do in that query, such as parsing CSV with
    the batch loader's rules, runs in an upstream query that stages its output as Parquet. Once
    started, a job is awaited and stopped like a single ``StreamingQuery``.
    """

    def __init__(self, spark: SparkSession, location: str, options: IngestOptions):
        self._spark = spark
        self._location = location
        self._intake = options
        self._partitions = options.state_partitions or int(
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        )
        self._queries: list[StreamingQuery] = []

    def arrivals(self, export: CsvExport, folder: str) -> DataFrame:
        """Stream the rows of the files in ``folder``, using the schema of the export's table.

        Columns outside that schema, such as PII, are dropped on read. A malformed CSV file fails
        the job before any row of its batch is committed; fix the file and restart.
        """
        if not self._intake.csv:
            return self.parquet_arrivals(export.table.schema, folder)

        def read_csv_batch(batch_df: DataFrame) -> DataFrame:
            paths = collect_batch_paths(batch_df)
            if not paths:
                return self._spark.createDataFrame([], export.table.schema)
            return export.read_files(batch_df.sparkSession, paths)

        return self.relay(
            export.table.name,
            self.file_arrivals(folder),
            read_csv_batch,
            export.table.schema,
        )

    def parquet_arrivals(self, schema: str, path: str) -> DataFrame:
        """Stream the rows of the Parquet files in a folder or matching a glob."""
        return self._source("parquet", schema, path)

    def file_arrivals(self, folder: str) -> DataFrame:
        """Stream the file paths in ``folder`` without reading content. Spark skips empty files."""
        files_df = self._source(
            "binaryFile", _FILE_SCHEMA, folder, recursiveFileLookup=True
        )
        return files_df.select("_metadata.file_path")

    def relay(
        self,
        name: str,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Stage ``transform`` of each micro-batch exactly once and return the output as a stream.

        Without a trigger interval, this blocks until the staging query finishes.
        """
        staging_dir = f"{self._location}/relays/{name}"

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            target = f"{staging_dir}/batch-{batch_id:010d}"
            if files.exists(self._spark, target):
                _force_state_commit(batch_df)
            else:
                files.write_atomically(
                    self._spark, target, transform(batch_df).write.parquet
                )

        self._start(df, stage_batch, f"{staging_dir}/checkpoint")
        if not self._intake.interval:
            self._queries.pop().awaitTermination()
        # A batch may write one file per partition, and the downstream query must keep up.
        max_files = max(self._intake.files_per_batch, self._partitions)
        return self._source(
            "parquet", schema, f"{staging_dir}/batch-*", maxFilesPerTrigger=max_files
        )

    def append(self, df: DataFrame) -> StreamingJob:
        """Append each row of the stream to the table exactly once."""
        return self._maintain(df, VersionedTable.add, df.schema)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], *, has_copies: bool = False
    ) -> StreamingJob:
        """Upsert the stream into the table, keeping the latest row for each key.

        Set ``has_copies`` to deduplicate each batch. An aggregation by ``keys`` does not need it,
        as it already emits at most one row per key in each batch.
        """

        def upsert_batch(
            table: VersionedTable, batch_df: DataFrame, batch_id: int
        ) -> None:
            table.add(
                batch_df.dropDuplicates(list(keys)) if has_copies else batch_df,
                batch_id,
            )

        return self._maintain(df, upsert_batch, df.schema, keys)

    def fold(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        schema: str,
    ) -> StreamingJob:
        """Overwrite a small summary table with ``merge_fn(summary, batch)`` on each batch."""

        def update_summary(
            table: VersionedTable, batch_df: DataFrame, batch_id: int
        ) -> None:
            table.replace_all(merge_fn(table.read(), batch_df), batch_id)

        return self._maintain(df, update_summary, StructType.fromDDL(schema))

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingJob:
        """Call ``handler`` with each batch and its ID. A restart may replay the last batch."""
        self._start(df, handler, f"{self._location}/checkpoint")
        return self

    def awaitTermination(self) -> None:
        """Block until the job terminates. If any query fails, stop the others and raise."""
        try:
            while not any(query.awaitTermination(1) for query in self._queries):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until all available files have been processed and committed to the table."""
        for query in self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop the job. It can be restarted from the same location."""
        for query in self._queries:
            query.stop()

    @property
    def lastProgress(self) -> StreamingQueryProgress | None:
        """The most recent progress update of the query that writes the table."""
        return self._queries[-1].lastProgress

    def _source(
        self, file_format: str, schema: str, path: str, **options: int
    ) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file.
        defaults = {
            "maxFilesPerTrigger": self._intake.files_per_batch,
            "maxFileAge": "36500d",
        }
        return self._spark.readStream.load(
            path, file_format, schema, **defaults | options
        )

    def _maintain(
        self,
        df: DataFrame,
        write_batch: Callable[[VersionedTable, DataFrame, int], None],
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> StreamingJob:
        table = VersionedTable(self._spark, self._location)
        table.ensure_created(schema, keys)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                _force_state_commit(batch_df)
            else:
                write_batch(table, batch_df, batch_id)

        return self.for_each_batch(df, process_batch)

    def _start(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
    ) -> None:
        interval = self._intake.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            df.writeStream.outputMode("update").foreachBatch(handler).trigger(**trigger)
        )
        # A query copies the session configuration when it starts.
        with (
            apply_default_settings(
                self._spark, _STATE_STORE_SETTINGS | CONVERSION_SETTINGS
            ),
            override_settings(
                self._spark, {_SHUFFLE_PARTITIONS_KEY: str(self._partitions)}
            ),
        ):
            self._queries.append(writer.start(checkpointLocation=checkpoint))


def collect_batch_paths(batch_df: DataFrame) -> list[str]:
    """Collect a :meth:`StreamingJob.file_arrivals` batch's paths (at most ``files_per_batch``)."""
    return sorted(files.normalize_path(path) for (path,) in batch_df.collect())


def _force_state_commit(batch_df: DataFrame) -> None:
    """Run an already written batch against a no-op sink so that Spark still commits its state."""
    batch_df.write.save(format="noop", mode="append")
