"""Publishing labelled rows as messages and decoding them again."""

from __future__ import annotations

import math
import shutil

from pyspark.sql import functions as F

from cardwatch.operators.messages import repeated_transaction_ids
from cardwatch.operators.validation import decode_message_values
from cardwatch.plans import labelled, messages
from cardwatch.schema import FEATURES, MESSAGE_SCHEMA
from cardwatch.streaming.totals import stream_totals


def _finite(v) -> bool:
    return v is not None and not math.isnan(v) and not math.isinf(v)


def test_publish_then_decode_gives_back_every_finite_input(spark, odd):
    sent = messages.publish_txn_messages(spark, odd)
    source = labelled.project_features(spark, odd)
    assert sent.count() == source.count()
    decoded = decode_message_values(sent).select(
        F.decode("key", "UTF-8").alias("key"), "transaction_id", "Class", *FEATURES
    )
    got = {r["transaction_id"]: r for r in decoded.collect()}
    for row in source.collect():
        tid = f"txn_{row['row_id']}"
        msg = got[tid]
        assert msg["key"] == tid
        for c in FEATURES:
            if _finite(row[c]):
                assert msg[c] == row[c], (tid, c)
            else:
                assert not _finite(msg[c]), (tid, c)
        want_class = None if row["Class"] is None else float(row["Class"])
        assert msg["Class"] == want_class


def test_stream_totals_read_a_file_or_a_folder_with_odd_labels(spark, tmp_path):
    # Message bodies made up for the test; only the two numbers other than 0 are frauds.
    labels = ["1", "2.5", "0", '"abc"', '""', "[1]", "{}", "null", '"NaN"']
    bodies = [(b"k", b'{"Class": %s}' % v.encode(), "t", 0, k, None, 0) for k, v in enumerate(labels)]
    rows = spark.createDataFrame([*bodies, (b"\xff", b"\xff", "t", 0, 99, None, 0)], MESSAGE_SCHEMA)
    rows.repartition(3).write.parquet(str(tmp_path / "folder" / "txn_messages.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "parts"))
    (tmp_path / "file").mkdir()
    shutil.copy(next((tmp_path / "parts").glob("part-*")), tmp_path / "file" / "txn_messages.parquet")
    for table in ("folder", "file"):
        assert [tuple(r) for r in stream_totals(spark, str(tmp_path / table)).collect()] == [(10, 2)]


def test_repeated_ids_that_are_not_text(spark):
    rows = spark.createDataFrame([(b"\xff", b"{}", "t", 0, k, None, 0) for k in range(2)], MESSAGE_SCHEMA)
    assert repeated_transaction_ids(rows).count() == 1
