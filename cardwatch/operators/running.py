"""Running totals over a sorted table of any size.

A window over the whole table would run in one task.  Instead rows are dealt
into ranges of the sort key; each task adds up its range in order, and the
totals of all ranges before it are added afterwards.  Ranges follow the rows,
so crowded values spread over as many tasks as any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.sources.store import ensure_checkpoint_dir


def running_totals(rows: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """``rows`` with ``<c>_upto`` for each whole-number column in ``counts``: its total up to this row in key order.

    No two rows may have equal keys.  The rows are stored once, in the
    checkpoint folder, so their ranges stay the same for every later step.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    upto = [f"{c}_upto" for c in counts]
    schema = T.StructType([*rows.schema.fields, T.StructField("_range", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in upto)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        total = dict.fromkeys(counts, 0)
        for batch in batches:
            columns = [*batch.columns, pa.array(np.full(len(batch), number, np.int32))]
            for c in counts:
                sums = total[c] + np.cumsum(batch.column(c).to_numpy(zero_copy_only=False), dtype=np.int64)
                total[c] = int(sums[-1]) if len(sums) else total[c]
                columns.append(pa.array(sums))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    summed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(add, schema).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = summed.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}") for c in counts])
    # One row per task of the step above, so small enough for one task and for every executor.
    before = ranges.select("_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in counts])
    return summed.join(F.broadcast(before), "_range").select(
        *rows.columns, *[(F.col(f"{c}_upto") + F.col(f"_{c}")).alias(f"{c}_upto") for c in counts]
    )
