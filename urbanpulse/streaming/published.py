"""Streams that keep a small published table and a table of unusable messages up to date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.sources.releases import Publisher, current_table


def run_published(spark: SparkSession, name: str, state: DataFrame,
                  shown: Callable[[DataFrame], DataFrame], unreadable: DataFrame,
                  out_dir: str) -> DataFrame:
    """Processes what the streams have to offer, stops, and returns the published table. A later run
    goes on from the checkpoint.

    ``state`` is a streaming aggregation with few rows; ``shown`` turns them into those of the table.
    Each micro-batch replaces the table as a whole, so one that is repeated after a failure publishes
    the same rows; readers (``current_table``) never see half of one. ``unreadable`` messages are appended to a table beside it.
    """
    publish = Publisher(f"{out_dir}/{name}")
    kept = (state.writeStream.outputMode("complete")
            .foreachBatch(lambda batch, batch_id: publish(shown(batch), batch_id))
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .queryName(name).trigger(availableNow=True).start())
    aside = (unreadable.writeStream.format("parquet")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/unreadable")
             .queryName(f"{name}_unreadable").trigger(availableNow=True)
             .start(f"{out_dir}/unreadable"))
    for query in (kept, aside):
        query.awaitTermination()
    return current_table(spark, publish.folder)
