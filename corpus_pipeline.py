"""Prepare a text corpus for training, in five stages.

Documents of poor quality go, then exact copies, then near copies; the rest
is mixed to the sources' target weights and encoded.  Each stage is stored
as Parquet in the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe, exact_dedup, jaccard_join, mixing, quality
from cardwatch.llm.queries import tokenizer_file
from cardwatch.llm.scratch import read_table, written


def _row_key(docs: DataFrame) -> Column:
    """A hash of the whole row, so that verdicts reach rows without an id, and no others that share one."""
    return F.xxhash64(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in docs.columns])


def _matching(docs: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is among ``ids``."""
    named = ids.select(F.col("doc_id").alias("__key"))
    return docs.withColumn("__key", key).join(named, "__key", "left_semi").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; each row is judged by itself, with or without an id."""
    key = _row_key(docs)
    judged = quality.judge_texts(docs.select(key.alias("doc_id"), "text", "lang", "source"))
    return _matching(docs, key, judged.where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.deduplicate(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group; one without an id counts under a hash of its row."""
    key = F.coalesce(F.col("doc_id"), _row_key(docs))
    grouped = jaccard_join.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    return _matching(docs, key, grouped.where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet their source's target."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and the packed ``ids`` of every document, in the order given."""
    coded = bpe.encode_texts(docs, tokenizer_file())
    return coded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
