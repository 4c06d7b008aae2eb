"""Text statistics and verdicts, BPE and token files against plain versions and the tokenizers library."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, by_id, documents, texts, words
from tokenizers import Tokenizer

from cardwatch.llm import bpe, quality, token_files


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, texts()).cache()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_text_statistics_match_a_plain_count(docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = quality.judge_texts(docs).cache()
    assert by_id(judged, "doc_id", *columns) == {k: plain.text_counts(t) for k, t in texts().items()}
    assert judged.where("kept AND base_failed").count() == 0


def test_one_more_text_switches_no_verdict(spark):
    rng = random.Random(21)
    # A source with many capitals of its own beside a plain one; the second table has one text more.
    rows = [(k, " ".join(words(rng, rng.randint(80, 200))), "plain") for k in range(500)]
    rows += [(1000 + k, " ".join(w.capitalize() for w in words(rng, rng.randint(80, 200))), "titles") for k in range(300)]
    judged = []
    for n in (len(rows) - 1, len(rows)):
        table = spark.createDataFrame([(*r, "en") for r in rows[:n]], "doc_id long, text string, source string, lang string")
        judged.append(by_id(quality.judge_texts(table), "doc_id", "kept", "distance"))
    clear = [k for k, (_, d) in judged[0].items() if abs(d - quality.FARTHEST) > 0.5]
    assert len(clear) > 700 and all(judged[0][k][0] == judged[1][k][0] for k in clear)


def test_texts_far_from_their_group_are_rejected(spark):
    rng = random.Random(8)
    rows = {k: " ".join(words(rng, rng.randint(80, 200))) for k in range(400)}
    # Invented noise: symbols and capitals where the other texts have none.
    rows |= {k: " ".join(w.upper() + "#$%" for w in words(rng, 100)) for k in range(400, 420)}
    kept = by_id(quality.judge_texts(documents(spark, rows)), "doc_id", "kept")
    assert not any(kept[k][0] for k in range(400, 420))
    assert all(kept[k][0] for k in range(400))


def test_ids_and_decoded_texts_equal_the_library(docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rows = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_file), tokenizer_file)
    got = by_id(rows, "doc_id", "ids", "decoded")
    for k, text in texts().items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k][0], "<u4").tolist() == ids
        assert got[k][1] == library.decode(ids, skip_special_tokens=False)


def test_random_texts_encode_like_the_library(tokenizer_file):
    library, own, rng = Tokenizer.from_file(tokenizer_file), bpe.tokenizer(tokenizer_file), random.Random(12)
    pieces = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "'s", "'ll", "a", "the", "The", "12", "\u00e9", "\u4e2d\u6587", "\U0001f600", "<|endoftext|>", "...", "_", "\x1f", "e\u0301"]
    for _ in range(2000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, repr(text)
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_new_words_are_merged_together(tokenizer_file, monkeypatch):
    library, own, rng = Tokenizer.from_file(tokenizer_file), bpe.Tokenizer(tokenizer_file), random.Random(13)
    monkeypatch.setattr(bpe, "TOGETHER", 2000)
    monkeypatch.setattr(bpe, "REMEMBERED", 300)
    # Invented words of 1 to 40 characters, some with a special token or other white space between them.
    made = ["".join(rng.choices("aaeinrst\u00e9\u4e2d.,1", k=rng.randint(1, 40))) for _ in range(1500)]
    found = [rng.choices([*made, "<|endoftext|>", "\u00a0", "<", ""], k=rng.randint(0, 30)) for _ in range(400)]
    found = [" ".join(t) for t in found]
    one_by_one = []
    monkeypatch.setattr(own, "merge", lambda word: one_by_one.append(word) or bpe.Tokenizer.merge(own, word))
    got = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(found)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in found]
    plain_texts = ["".join(rng.choices("xyz", k=9)) for _ in range(50)]
    one_by_one.clear()
    assert list(own.encode_all(plain_texts)) == [own.encode(t) for t in plain_texts]
    assert not one_by_one


def test_token_files_give_back_every_document(docs, tokenizer_file):
    folder = tempfile.mkdtemp(prefix="token-files-")
    index = token_files.write_sequences(docs, folder, tokenizer_file, length=64, batch_rows=4)
    got = by_id(token_files.checksum_documents(index, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    assert got == plain.token_rows(texts(), Tokenizer.from_file(tokenizer_file))


def test_empty_tables(spark, tokenizer_file):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.judge_texts(none).count() == 0
    assert bpe.decode_ids(bpe.encode_texts(none, tokenizer_file), tokenizer_file).count() == 0
    folder = tempfile.mkdtemp(prefix="token-files-")
    assert token_files.checksum_documents(token_files.write_sequences(none, folder, tokenizer_file), folder).count() == 0


def test_repeated_rows_and_null_ids_keep_their_rows(spark, tokenizer_file):
    text = " ".join(words(random.Random(6), 90))
    rows = spark.createDataFrame([(None, text, None, None, "", 1, "", 1), *[(7, text, None, None, "", 1, "", 1)] * 2], SCHEMA)
    assert quality.judge_texts(rows).count() == 3
    assert bpe.encode_texts(rows, tokenizer_file).agg(F.countDistinct("ids"), F.count("*")).first()[:] == (1, 3)
    folder = tempfile.mkdtemp(prefix="token-files-")
    found = token_files.checksum_documents(token_files.write_sequences(rows, folder, tokenizer_file), folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, 7, 7]
    assert [r["start"] for r in found] == [k * found[0]["n_tokens"] for k in range(3)]
