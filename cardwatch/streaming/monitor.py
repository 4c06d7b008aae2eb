"""The operator monitor: each scored micro-batch, fraud and legit alike.

The console shows up to 20 untruncated rows of every batch.  The same rows
are also kept in a monitor table (``batch_id`` plus the six prediction
columns) so the display can be inspected after the fact.  The 20-row cap is
the display's own limit; the predictions table itself keeps every row.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.messages import message_table_source
from cardwatch.sources.store import new_folder
from cardwatch.streaming.scoring import console_monitor, start_scoring_stream

DISPLAY_ROWS = 20


def recording_monitor(folder: str, rows: int = DISPLAY_ROWS):
    """Show up to ``rows`` rows of each scored batch on the console and keep the same ones."""
    show = console_monitor(rows)

    def monitor(scored: DataFrame, batch_id: int) -> None:
        # Taken once: a second limit could pick other rows.
        shown = scored.sparkSession.createDataFrame(scored.limit(rows).collect(), scored.schema).coalesce(1)
        shown.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
        show(shown, batch_id)

    return monitor


def stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring stream over the message log and return what the monitor showed."""
    from cardwatch.plans.training import trained_run

    run = trained_run(spark, tables_dir)
    pipeline = PipelineModel.load(run.model_path)
    folder = new_folder(spark, "stream_monitor")
    shown = os.path.join(folder, "monitor")
    query = start_scoring_stream(
        spark,
        message_table_source(tables_dir),
        pipeline,
        {"predictions": os.path.join(folder, "predictions"), "quarantine": os.path.join(folder, "quarantine")},
        os.path.join(folder, "checkpoint"),
        monitor=recording_monitor(shown),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return spark.read.parquet(shown).select(
        "batch_id", "transaction_id", "fraud_probability", "prediction", "alert", "Class", "processed_at"
    )
