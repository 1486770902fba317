"""Store analysis results as Parquet."""

from __future__ import annotations

import hashlib
import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import get_shared_dir
from tallyworks.sources import files
from tallyworks.sources.errors import SourceError
from tallyworks.sources.tables import validate_name

_log = logging.getLogger(__name__)

# Archive directory for previous versions of tables and results, alongside the current ones.
HISTORY_FOLDER = "_history"


def default_output_dir(spark: SparkSession, warehouse: str) -> str:
    """Return the default output directory for results computed from ``warehouse``.

    The path is fixed for the whole application, so rerunning an analysis replaces its result.
    It is inside the shared working directory; use your own directory for results that must persist.
    """
    return f"{get_shared_dir(spark)}/results-{hashlib.sha256(warehouse.encode()).hexdigest()[:12]}"


def result_path(output: str, name: str) -> str:
    """Return the directory under ``output`` for the result ``name``."""
    return f"{output}/{validate_name(name)}"


def write_result(result: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``result`` as Parquet to the directory ``name`` in ``output``, and read it back.

    Replaces any previous result of that name, complete or partial; see :func:`replace_result`.
    Other data in ``output`` is left untouched.
    """
    spark = result.sparkSession
    path = result_path(output, name)
    claim_output_dir(spark, path, marker=f"{output}/_results/{name}")
    replace_result(result, path)
    _log.info("Wrote %s", path)
    return spark.read.schema(result.schema).parquet(path)


def replace_result(df: DataFrame, path: str) -> None:
    """Replace the Parquet data at ``path`` with ``df``, archiving the previous version.

    Existing data stays in place until the new write completes, so a failed job loses nothing.
    It is then moved intact to ``_history/<name>/<time>``, where it can still be read.
    """
    spark = df.sparkSession
    if not files.exists(spark, path):
        df.write.parquet(path)
        return
    parent, _, name = path.rpartition("/")
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    history_dir = f"{parent}/{HISTORY_FOLDER}/{name}"
    df.write.parquet(f"{history_dir}/_draft-{version}")
    files.rename(spark, path, f"{history_dir}/{version}")
    files.rename(spark, f"{history_dir}/_draft-{version}", path)
    spark.catalog.refreshByPath(path)


def claim_output_dir(spark: SparkSession, path: str, marker: str) -> None:
    """Create the ``marker`` file to record that this library owns ``path``, including on reruns.

    Existing data without a marker is treated as externally owned and is never overwritten.
    """
    if not files.exists(spark, marker):
        if files.exists(spark, path):
            raise SourceError(
                f"{path} was not written by tallyworks; choose another folder."
            )
        files.write_text(spark, marker, "")
