"""The operators applied to the tables of a folder, each as a function of the session and that folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe, exact_dedup, jaccard_join, mixing, quality, substring_dedup, token_files, url_filter, vector_codes, warc_store
from cardwatch.llm.scratch import read_table
from cardwatch.sources.store import new_folder

#: Hosts and path prefixes with their verdicts.
URL_RULES = """
    SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality.judge_texts(read_table(spark, tables_dir, "documents"))


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document from the files read back."""
    folder = new_folder(spark, "token-files")
    index = token_files.write_sequences(read_table(spark, tables_dir, "documents"), folder, tokenizer_file())
    return token_files.checksum_documents(index, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file())
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    found = exact_dedup.deduplicate(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and describe each record as read back."""
    folder = new_folder(spark, "warc")
    warc_store.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc_store.describe_records(warc_store.read_archive(spark, folder))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it, in order of first use."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.size("times")).alias("taken")
    rows = plan.select("doc_id", "size", "source_size", "target", taken, F.get("times", F.lit(0)).alias("first_time"))
    return mixing.in_training_order(rows, "first_time")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return url_filter.match_urls(read_table(spark, tables_dir, "pages"), spark.sql(URL_RULES))


def near_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document as repeated strings, and the digest of what remains."""
    found = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def code_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's code and squared error, that of all with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.fit_codes(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
