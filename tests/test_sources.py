"""Readers: CSV columns bound by name, a missing predictions table is empty.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from cardwatch.schema import COMPONENTS, PREDICTION_COLUMNS
from cardwatch.sources.tables import read_card_txns, read_stored_predictions


def test_csv_columns_are_bound_by_name(spark):
    folder = tempfile.mkdtemp(prefix="cardwatch-csv-")
    path = os.path.join(folder, "txns.csv")
    header = ["Amount", "Class", "row_id", *reversed(COMPONENTS), "Time"]
    values = {"Amount": "9.99", "Class": "1", "row_id": "7", "Time": "406"}
    values.update({c: str(i / 10) for i, c in enumerate(COMPONENTS, start=1)})
    bad = dict(values, row_id="8", Amount="abc")
    with open(path, "w") as out:
        out.write(",".join(header) + "\n")
        for row in (values, bad):
            out.write(",".join(row[h] for h in header) + "\n")
    rows = {r["row_id"]: r for r in read_card_txns(spark, path, fmt="csv").collect()}
    r = rows[7]
    assert (r["Time"], r["Amount"], r["Class"]) == (406.0, 9.99, 1)
    assert [r[c] for c in COMPONENTS] == [i / 10 for i in range(1, 29)]
    assert rows[8]["Amount"] is None


def test_missing_predictions_table_is_empty(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="cardwatch-none-"), "predictions")
    df = read_stored_predictions(spark, missing)
    assert df.columns == PREDICTION_COLUMNS
    assert df.count() == 0
