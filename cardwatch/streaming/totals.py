"""Running totals over the message stream: messages and labelled frauds.

A global streaming aggregate keeps one row of state (two counters) in the
checkpointed state store, so a restart resumes the counts without reading
any message twice.  Partial counts are combined map-side within each
micro-batch before the single-row merge.  Every record counts toward
``total``, null, empty, broken and repeated ones included; ``frauds``
counts values whose ``Class`` is a JSON number other than 0.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.messages import totals
from cardwatch.sources.messages import message_table_source, read_message_stream
from cardwatch.sources.store import new_folder


def start_totals_stream(
    spark: SparkSession,
    source: dict,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``total, frauds`` up to date in ``output`` after every micro-batch.

    The aggregate runs in complete mode; each batch's one-row result
    replaces the previous one, so a replayed batch rewrites the same value.
    """

    def write(result: DataFrame, batch_id: int) -> None:
        result.coalesce(1).write.mode("overwrite").parquet(output)

    stream = read_message_stream(spark, source)
    return (
        totals(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over the whole message log, computed as a stream."""
    folder = new_folder(spark, "stream_totals")
    output = os.path.join(folder, "totals")
    query = start_totals_stream(
        spark,
        message_table_source(tables_dir),
        output,
        os.path.join(folder, "checkpoint"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return spark.read.parquet(output).select("total", "frauds")
