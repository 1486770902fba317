"""Validate incoming CSV files, ingesting the valid ones and quarantining the rest."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyworks.session import materialize
from tallyworks.sources import files
from tallyworks.sources.conversion import SOURCE_FILE
from tallyworks.sources.csv_export import ERROR_COLUMN, CsvExport
from tallyworks.streaming.jobs import IngestOptions, StreamingJob, collect_batch_paths
from tallyworks.streaming.store import VersionedTable, read_stream_table

_VALIDATION_RESULT_SCHEMA = "source_file string, fault string"


def start_file_validation(
    spark: SparkSession,
    location: str,
    options: IngestOptions,
    export: CsvExport,
    folder: str,
) -> StreamingJob:
    """Append the records of each valid file in ``folder`` exactly once, with ``source_file``.

    A file is valid if a batch load would accept it. Invalid files are skipped entirely and do not
    fail the job. Each file's result is stored for :func:`read_validation_results`. Resubmit a
    corrected file under a new name.
    """
    data_table = VersionedTable(spark, location)
    results_table = VersionedTable(spark, f"{location}/verdicts")
    data_table.ensure_created(
        StructType.fromDDL(f"{export.table.schema}, source_file string")
    )
    results_table.ensure_created(StructType.fromDDL(_VALIDATION_RESULT_SCHEMA))

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = collect_batch_paths(batch_df)
        records, errors = export.inspect_files(batch_df.sparkSession, paths)
        source_file = files.normalize_path_column(col(SOURCE_FILE)).alias("source_file")
        records = materialize(
            records.select(*export.table.columns, source_file, ERROR_COLUMN)
        )
        errors |= (
            records.groupBy("source_file").agg(F.min(ERROR_COLUMN)).dropna().collect()
        )
        if not data_table.has_batch(batch_id):
            data_table.add(
                records.filter(~col("source_file").isin(*errors)).drop(ERROR_COLUMN),
                batch_id,
            )
        if not results_table.has_batch(batch_id):
            results = pa.table(
                {"source_file": paths, "fault": list(map(errors.get, paths))}
            )
            results_table.add(
                spark.createDataFrame(results, _VALIDATION_RESULT_SCHEMA).coalesce(1),
                batch_id,
            )

    job = StreamingJob(spark, location, options)
    return job.for_each_batch(job.file_arrivals(folder), validate_batch)


def read_validation_results(spark: SparkSession, location: str) -> DataFrame:
    """Return each ``source_file`` validated so far. Files with a ``fault`` are quarantined."""
    return read_stream_table(spark, f"{location}/verdicts")
