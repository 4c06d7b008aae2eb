"""Numbering and checking records of CSV files without ids; all records are made up."""

from __future__ import annotations

import pytest

from cardwatch.plans import labelled
from cardwatch.schema import COMPONENTS, RAW_COLUMNS
from cardwatch.sources.records import read_records


def _line(**over) -> str:
    values = {c: "0.5" for c in COMPONENTS} | {"Time": "10", "Amount": "1e-05", "Class": "0"} | over
    return ",".join(values[c] for c in reversed(RAW_COLUMNS))


HEADER = ",".join(reversed(RAW_COLUMNS))


@pytest.mark.parametrize("size", ["1k", "64m"])
def test_ids_are_positions_however_files_are_split(spark, tmp_path, size):
    folder = tmp_path / "export"
    folder.mkdir()
    n = 0
    for part in (2, 10, 100000, 99999, 7):
        lines = [HEADER] + [f"{n + k},{'x' * (k % 50)}" for k in range(300 * (part != 7))]
        lines[0] = "n,text"
        (folder / f"part-{part:05d}.csv").write_text("\n".join(lines) + "\n")
        n += 300 * (part != 7)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        rows = read_records(spark, str(folder), str(tmp_path / "staged")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Written as 2, 10, 100000, 99999; read in order of the part numbers.
    order = [*range(600), *range(900, 1200), *range(600, 900)]
    assert [int(r["n"]) for r in sorted(rows, key=lambda r: r["row_id"])] == order
    assert sorted(r["row_id"] for r in rows) == list(range(1200))


def test_csv_records_are_checked_by_name(spark, tmp_path):
    lines = {
        0: _line(), 1: _line(Class="1"), 2: _line(Class="0.7"), 3: _line(Class="1.0"), 4: _line(V3=""),
        5: _line(V3="abc", Time="1d"), 6: _line(Amount="NaN"), 7: _line(Amount="-3.25"), 8: _line(), 9: _line(Class="2", V1="1e999"),
    }
    path = tmp_path / "txns.csv"
    path.write_text("\n".join([HEADER, *lines.values()]) + "\n")
    paths = labelled.ingest_csv(spark, str(path))
    clean = {r["row_id"]: r for r in spark.read.parquet(paths["clean"]).collect()}
    assert sorted(clean) == [0, 1, 3, 7, 8]
    assert (clean[7]["Amount"], clean[0]["Amount"], clean[3]["Class"], clean[0]["Time"]) == (-3.25, 1e-05, 1, 10.0)
    held = {r["row_id"]: r for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert {k: r["errors"] for k, r in held.items()} == {2: ["Class"], 4: ["V3"], 5: ["Time", "V3"], 6: ["Amount"], 9: ["V1", "Class"]}
    assert (held[5]["V3"], held[2]["Class"]) == ("abc", "0.7")


def test_an_exported_table_comes_back(spark, odd, tmp_path):
    table = labelled.card_txns(spark, odd).orderBy("row_id")
    rows = [tuple(r)[1:] for r in table.collect()]
    table.drop("row_id").write.option("header", "true").csv(str(tmp_path / "csv"))
    paths = labelled.ingest_csv(spark, str(tmp_path / "csv"))
    wanted = {tuple(r) for r in labelled.valid_rows(spark, odd).drop("row_id").collect()}
    clean = spark.read.parquet(paths["clean"]).collect()
    assert {tuple(r)[1:] for r in clean} == wanted
    assert all(tuple(r)[1:] == rows[r["row_id"]] for r in clean)
    assert len(clean) + spark.read.parquet(paths["quarantine"]).count() == len(rows)
