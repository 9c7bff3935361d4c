"""Scoring proposals as they are submitted, with Structured Streaming.

The model bundle is loaded once when the stream starts; every micro-batch is
scored with the same rules as batch scoring and written under its batch id, so a
batch replayed after a restart overwrites its own output and nothing is scored
twice into the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursecast.plans.outputs import lasting_folder
from coursecast.plans.scoring import score_frame
from coursecast.plans.training import Bundle, load_or_train
from coursecast.sources.tables import PROPOSALS
from coursecast.streaming.purchases import read_stream, stream_path


def start_scoring(spark: SparkSession, source: str, bundle: Bundle, table: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the scoring stream: each batch of proposals is scored and stored under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        score_frame(batch, bundle).write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    proposals = read_stream(spark, source, schema=PROPOSALS, max_files_per_trigger=max_files_per_trigger)
    writer = proposals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored scores of every batch."""
    return spark.read.parquet(table).drop("batch_id")


def streaming_score_proposals(spark: SparkSession, data_dir: str, bundle_dir: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Score every available proposal through the stream; return the stored scores."""
    bundle, _ = load_or_train(spark, data_dir, bundle_dir)
    folder = lasting_folder(spark, "streaming_score_proposals", data_dir, output, feed="proposals", fixed=(bundle.path,))
    table = os.path.join(folder, "scored_proposals")
    start_scoring(spark, stream_path(spark, data_dir, "proposals"), bundle, table, os.path.join(folder, "_checkpoint")
                  ).awaitTermination()
    return scored_table(spark, table)
