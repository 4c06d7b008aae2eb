"""Format conversations as training texts, with the parts to learn marked, and read them back."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.templates import compile_template

#: A heading with the role, the text, and an end mark; what assistants say is to be learned.
TURNS = """{% for message in messages %}### {{ message.role | line }}:
{% if message.role == "assistant" %}{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}
</turn>
{% endfor %}"""
#: Strings that mark turns. Inside a text each gets a backslash in front.
CONTROL = re.compile(r"###|</turn>")
ESCAPED = re.compile(r"\\(###|</turn>)")
TURN = re.compile(r"### ([^\n]*):\n(.*?)\n</turn>\n", re.DOTALL)

#: Characters after which a long conversation goes on in another row.
PIECE = 1 << 20
FORMATTED = "conv_id long, piece long, text string, learned array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """``text`` with a backslash before each control string, so none can end a turn or start one."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"\1", text)


def escape_line(text: str) -> str:
    """``text`` on one line: backslashes doubled, line feeds as ``\\n``."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def unescape_line(text: str) -> str:
    """The text that ``escape_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "line": escape_line}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _pieces(chunks: Iterator[tuple[str, int]]) -> Iterator[tuple[str, list[dict]]]:
    """Text with the spans of its generation blocks, cut after about ``PIECE`` characters but never inside a block."""
    texts, spans, size, last = [], [], 0, 0
    for text, block in chunks:
        if size >= PIECE and block != last:
            yield "".join(texts), spans
            texts, spans, size = [], [], 0
        if block and block == last:
            spans[-1]["end"] += len(text)
        elif block:
            spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size, last = size + len(text), block
    yield "".join(texts), spans


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, characters: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded length and text."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == size or length > characters:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """``conv_id, piece, text, learned``: each conversation's text, and the spans of it that are to be learned.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.
    Turns are taken in order of ``turn``, then role, then text, nulls first;
    repeated rows are repeated turns.  A null role or text is empty.  The
    template sees ``messages`` with ``role`` and ``text``.  A conversation
    streams through its task; one of over a million characters takes several
    rows, numbered from 0.
    """
    compile_template(template, FILTERS)  # Shows mistakes before any task starts.
    schema = pa.schema([
        ("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()),
        ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, FILTERS)

        def rows() -> Iterator[tuple]:
            for conv, group in itertools.groupby(_rows(batches), itemgetter(0)):
                messages = ({"role": role or "", "text": text or ""} for _, role, text in group)
                for k, (text, spans) in enumerate(_pieces(write({"messages": messages}))):
                    yield conv, k, text, spans

        return _batches(rows(), schema)

    named = turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    dealt = named.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.drop("turn").mapInArrow(render, FORMATTED)


def read_turns(pieces: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a conversation in the format of ``TURNS``; holds one turn at a time."""
    rest = ""
    for piece in pieces:
        rest, at = rest + piece, 0
        while found := TURN.match(rest, at):
            yield unescape_line(found[1]), unescape(found[2])
            at = found.end()
        rest = rest[at:]
    if rest:
        raise ValueError("a conversation ends within a turn")


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read from its text in the format of ``TURNS``.

    ``n_turns`` and ``turns_sha256`` cover role, line feed, text and line feed
    of all turns; ``loss_chars`` and ``loss_sha256`` the text to be learned,
    without escapes; ``formatted_chars`` is the text's length.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, group in itertools.groupby(_rows(batches), itemgetter(0)):
                said, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

                def texts() -> Iterator[str]:
                    for _, text, spans in group:
                        counts[2] += len(text)
                        for span in spans:
                            part = unescape(text[span["start"] : span["end"]])
                            counts[1] += len(part)
                            learned.update(part.encode())
                        yield text

                for role, text in read_turns(texts()):
                    counts[0] += 1
                    said.update(f"{role}\n{text}\n".encode())
                yield conv, counts[0], said.hexdigest(), counts[1], learned.hexdigest(), counts[2]

        return _batches(rows(), schema)

    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    fields = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return dealt.select("conv_id", "text", "learned").mapInArrow(describe, fields)
