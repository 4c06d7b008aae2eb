"""Jobs over the labelled transaction table.

Each job takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs whose purpose includes writing something
(the clean table, the quarantine, the scaling statistics) write into a
fresh folder of the shared work store and return what they wrote, read
back, so the result is the stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.ids import transaction_id
from cardwatch.operators.features import assemble_features, feature_projection
from cardwatch.operators.neighbours import nearest_neighbours
from cardwatch.operators.profile import class_distribution, dataset_profile, duplicate_records
from cardwatch.operators.sampling import split_class_counts, stratified_split
from cardwatch.operators.scaling import fit_scaler, load_scaler, save_scaler, scaler_stats, standardize
from cardwatch.operators.smote import smote
from cardwatch.operators.validation import split_valid, validate_card_txns
from cardwatch.operators.features import feature_array
from cardwatch.schema import CARD_TXN_SCHEMA, FEATURES, LABEL, RAW_COLUMNS, SEED
from cardwatch.sources.records import read_records
from cardwatch.sources.store import ensure_checkpoint_dir, new_folder, remove_folder
from cardwatch.sources.tables import read_card_txns, table_path, typed_columns


def card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table, columns bound by name."""
    return read_card_txns(spark, table_path(tables_dir, "card_txns"))


def ingest(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> dict[str, str]:
    """Read raw labelled rows, write the valid ones and quarantine the rest.

    Returns the locations ``{"clean": ..., "quarantine": ...}``.  The
    quarantine keeps every input column plus ``errors``.
    """
    raw = read_card_txns(spark, source, fmt=fmt, options=options)
    good, bad = split_valid(validate_card_txns(raw))
    out = new_folder(spark, "ingest")
    paths = {"clean": f"{out}/clean", "quarantine": f"{out}/quarantine"}
    good.write.mode("overwrite").parquet(paths["clean"])
    bad.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def ingest_csv(spark: SparkSession, source: str, options: dict | None = None) -> dict[str, str]:
    """Number the records of a headered CSV without ids, write the valid ones and quarantine the rest.

    Returns locations as ``ingest`` does.  The quarantine has ``row_id``, the
    names of the failing columns in ``errors``, and the record's own texts.
    """
    out = new_folder(spark, "ingest")
    staged, paths = f"{out}/staged", {"clean": f"{out}/clean", "quarantine": f"{out}/quarantine"}
    records = read_records(spark, source, staged, options)
    typed = records.select(*typed_columns(records, CARD_TXN_SCHEMA), F.struct(*RAW_COLUMNS).alias("_texts"))
    good, bad = split_valid(validate_card_txns(typed))
    good.drop("_texts").write.parquet(paths["clean"])
    bad.select("row_id", "errors", "_texts.*").write.parquet(paths["quarantine"])
    remove_folder(spark, staged)
    return paths


def ingest_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled rows with their ingest ids, as written to the clean table."""
    paths = ingest(spark, table_path(tables_dir, "card_txns"))
    return spark.read.parquet(paths["clean"])


def validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, valid, errors`` for every labelled row."""
    return validate_card_txns(card_txns(spark, tables_dir)).select("row_id", "valid", "errors")


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled rows only."""
    return split_valid(validate_card_txns(card_txns(spark, tables_dir)))[0]


def profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, column and fraud counts of the labelled table."""
    return dataset_profile(card_txns(spark, tables_dir))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per Class value, null included."""
    return class_distribution(card_txns(spark, tables_dir))


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and scale of Amount and Time over the whole table, saved for scoring jobs."""
    stats = scaler_stats(card_txns(spark, tables_dir))
    path = new_folder(spark, "scaler")
    stats.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def whole_table_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row with Amount_scaled and Time_scaled (whole-table statistics)."""
    txns = card_txns(spark, tables_dir)
    return standardize(txns, fit_scaler(txns))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, Amount_scaled, Time_scaled`` for every labelled row."""
    return whole_table_scaled(spark, tables_dir).select("row_id", "Amount_scaled", "Time_scaled")


def project_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id``, the 30 model features in order, and Class."""
    return feature_projection(whole_table_scaled(spark, tables_dir))


def assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id``, ``features`` (30 doubles in model order), Class."""
    return assemble_features(whole_table_scaled(spark, tables_dir))


def transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id`` and its message transaction id."""
    return card_txns(spark, tables_dir).select("row_id", transaction_id("row_id").alias("transaction_id"))


def scaler_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the statistics, reload them, and standardize with the copy."""
    txns = card_txns(spark, tables_dir)
    path = new_folder(spark, "scaler")
    save_scaler(spark, fit_scaler(txns), path)
    loaded = load_scaler(spark, path)
    return standardize(txns, loaded).select("row_id", "Amount_scaled", "Time_scaled")


def duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of labelled rows repeating one record under different ids."""
    return duplicate_records(card_txns(spark, tables_dir))


@dataclass
class Prepared:
    """The valid rows split and scaled with training statistics."""

    split: DataFrame
    stats: dict
    train: DataFrame
    test: DataFrame
    test_raw: DataFrame


def prepare(spark: SparkSession, tables_dir: str, seed: int = SEED) -> Prepared:
    """Validate, split per class, and scale both splits with training statistics.

    The split is materialized once (written through ``checkpoint``, which
    survives a lost executor and cuts lineage), so every later step reads
    the same rows.
    """
    ensure_checkpoint_dir(spark)
    split = stratified_split(valid_rows(spark, tables_dir), seed=seed).checkpoint()
    train_raw = split.filter(F.col("split") == "train")
    stats = fit_scaler(train_raw)
    scaled = standardize(split, stats)
    keep = ["row_id", *FEATURES, LABEL]
    return Prepared(
        split=split,
        stats=stats,
        train=scaled.filter(F.col("split") == "train").select(*keep),
        test=scaled.filter(F.col("split") == "test").select(*keep),
        test_raw=split.filter(F.col("split") == "test").select("row_id", *RAW_COLUMNS),
    )


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, Class, split`` for every valid row."""
    return stratified_split(valid_rows(spark, tables_dir)).select("row_id", LABEL, "split")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and class."""
    return split_class_counts(stratified_split(valid_rows(spark, tables_dir)))


def _minority_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = prepare(spark, tables_dir).train
    return train.filter(F.col(LABEL) == 1).select("row_id", feature_array(FEATURES).alias("f"))


def minority_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five nearest fraud training rows of each fraud training row."""
    return nearest_neighbours(_minority_points(spark, tables_dir), k=5, exact=True)


def approx_minority_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five near fraud training rows of each, from the neighbour graph."""
    return nearest_neighbours(_minority_points(spark, tables_dir), k=5, exact=False)


def oversampled(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows plus synthetic fraud rows up to the legit count."""
    return smote(prepare(spark, tables_dir, seed).train, k=5, seed=seed)


def balanced_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per class after rebalancing, which follow from the split's counts."""
    split = stratified_split(valid_rows(spark, tables_dir)).where("split = 'train'")
    counts = split.agg(F.count_if(F.col(LABEL) == 0).alias("legit"), F.count_if(F.col(LABEL) == 1).alias("fraud"))
    rows = [F.struct(F.lit(c).alias(LABEL), n.alias("rows")) for c, n in ((0, F.col("legit")), (1, F.greatest("legit", "fraud")))]
    return counts.select(F.inline(F.array(*rows)))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; tests compare the jobs with it.

def _finite(x: str) -> str:
    # Tested on the text form: a Parquet scan may fold isfinite() from column statistics.
    return f"({x} IS NOT NULL AND lower(CAST({x} AS VARCHAR)) NOT LIKE '%nan' AND lower(CAST({x} AS VARCHAR)) NOT LIKE '%inf%')"


_STATS_SQL = f"""
SELECT avg(Amount) FILTER (WHERE {_finite("Amount")}) AS am,
       coalesce(nullif(stddev_pop(Amount) FILTER (WHERE {_finite("Amount")}), 0), 1.0) AS asd,
       avg("Time") FILTER (WHERE {_finite('"Time"')}) AS tm,
       coalesce(nullif(stddev_pop("Time") FILTER (WHERE {_finite('"Time"')}), 0), 1.0) AS tsd
FROM card_txns
"""

DATASET_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(31 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS frauds,
       CAST(100.0 * count(*) FILTER (WHERE Class = 1) / nullif(count(Class), 0) AS DOUBLE) AS fraud_pct
FROM card_txns
"""

CLASS_DISTRIBUTION_SQL = """
SELECT Class, CAST(count(*) AS BIGINT) AS rows FROM card_txns GROUP BY Class
"""

SCALER_FIT_SQL = f"""
WITH s AS ({_STATS_SQL})
SELECT 'Amount' AS "column", CAST(am AS DOUBLE) AS mean, CAST(asd AS DOUBLE) AS scale FROM s
UNION ALL
SELECT 'Time' AS "column", CAST(tm AS DOUBLE) AS mean, CAST(tsd AS DOUBLE) AS scale FROM s
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH s AS ({_STATS_SQL})
SELECT row_id,
       CASE WHEN {_finite("Amount")} THEN (Amount - am) / asd END AS Amount_scaled,
       CASE WHEN {_finite('"Time"')} THEN ("Time" - tm) / tsd END AS Time_scaled
FROM card_txns, s
"""

FEATURE_PROJECTION_SQL = f"""
WITH s AS ({_STATS_SQL})
SELECT row_id, {", ".join(f"V{i}" for i in range(1, 29))},
       CASE WHEN {_finite("Amount")} THEN (Amount - am) / asd END AS Amount_scaled,
       CASE WHEN {_finite('"Time"')} THEN ("Time" - tm) / tsd END AS Time_scaled,
       Class
FROM card_txns, s
"""

TRANSACTION_IDS_SQL = """
SELECT row_id, 'txn_' || CAST(row_id AS VARCHAR) AS transaction_id FROM card_txns
"""

_VALID_SQL = f"""
SELECT * FROM card_txns
WHERE {" AND ".join(_finite(c) for c in ['"Time"', *[f"V{i}" for i in range(1, 29)], "Amount"])}
  AND Class IN (0, 1)
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH n AS (SELECT Class, count(*) AS n FROM ({_VALID_SQL}) GROUP BY Class),
     t AS (SELECT Class, CAST(floor(0.2 * n + 0.5) AS BIGINT) AS test, n FROM n)
SELECT 'train' AS split, CAST(Class AS INTEGER) AS Class, CAST(n - test AS BIGINT) AS rows FROM t
UNION ALL
SELECT 'test' AS split, CAST(Class AS INTEGER) AS Class, CAST(test AS BIGINT) AS rows FROM t
"""

BALANCED_CLASS_DISTRIBUTION_SQL = f"""
WITH n AS (SELECT Class, count(*) AS n FROM ({_VALID_SQL}) GROUP BY Class),
     t AS (SELECT Class, n - CAST(floor(0.2 * n + 0.5) AS BIGINT) AS train FROM n)
SELECT CAST(Class AS INTEGER) AS Class,
       CAST(CASE WHEN (SELECT train FROM t WHERE Class = 1) > (SELECT train FROM t WHERE Class = 0)
                 THEN train ELSE (SELECT train FROM t WHERE Class = 0) END AS BIGINT) AS rows
FROM t
"""

DUPLICATE_CARD_TXNS_SQL = f"""
SELECT min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS copies,
       list(row_id ORDER BY row_id) AS row_ids
FROM card_txns
GROUP BY "Time", {", ".join(f"V{i}" for i in range(1, 29))}, Amount, Class
HAVING count(*) >= 2
"""
