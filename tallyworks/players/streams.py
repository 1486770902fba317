"""Streaming valuation of incoming players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from tallyworks.players import valuation
from tallyworks.players.ingest import PLAYERS_EXPORT
from tallyworks.sources.results import result_path, write_result
from tallyworks.streaming.jobs import IngestOptions, StreamingJob


def fit_and_save_value_model(players: DataFrame, output_dir: str) -> str:
    """Fit and save the value model used to score the stream, and return its path."""
    write_result(valuation.value_model(players), output_dir, "value_model")
    return result_path(output_dir, "value_model")


def start_valuation(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    players: str,
    value_model: str,
) -> StreamingJob:
    """Start a stream that appends a predicted value per player with a rating, potential and age.

    ``value_model`` is the path to the saved model, which the scouting report also writes. Players
    with no market value yet get a prediction and a null residual.
    """
    job = StreamingJob(spark, location, intake)
    stream_df = job.arrivals(PLAYERS_EXPORT, players)
    scorable_df = stream_df.dropna(subset=valuation.FEATURE_COLUMNS)
    predictions_df = valuation.with_valuation(
        scorable_df, spark.read.parquet(value_model)
    ).select(
        "player_id", exp("predicted_log_value").alias("predicted_value_eur"), "residual"
    )
    return job.append(predictions_df)
