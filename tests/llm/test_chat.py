"""Templates, and conversations formatted and read back; all conversations are made up."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import by_id

from cardwatch.llm import chat
from cardwatch.llm.templates import TemplateError, compile_template, fold, parse

FILTERS = {"up": str.upper, "escape": chat.escape}


def _written(source: str, **values) -> str:
    return "".join(text for text, _ in compile_template(source, FILTERS)(values))


@pytest.mark.parametrize(("source", "text"), [
    ("", ""),
    ("a{{ x }}b{{ 'c' ~ 1 | up }}", "aXb" + "c1"),
    ("{{ (x ~ 'y') | up }}{{ m.k }}{{ m['k'] }}", "XYvv"),
    ("{% for i in l %}{{ loop.index }}{{ i }}{% if not loop.last %},{% endif %}{% endfor %}{{ i }}", "1p,2q,3ri"),
    ("{% for i in l %}{% for i in l %}{{ i }}{% endfor %}{{ i }}{{ loop.first }} {% endfor %}", "pqrpTrue pqrqFalse pqrrFalse "),
    ("{% if x == 'a' %}1{% elif x == 'X' and not n %}2{% else %}3{% endif %}", "2"),
    ("{% if 1 == 2 %}1{% elif x != 'X' or n %}2{% else %}3{% endif %}{{ n }}", "3"),
])
def test_templates(source, text):
    assert _written(source, x="X", m={"k": "v"}, l=["p", "q", "r"], n=None, i="i") == text


@pytest.mark.parametrize("source", [
    "{% for x in y %}", "{% endif %}", "{{ }}", "{{ a b }}", "{{ x | other }}", "{% if a %}{% else %}{% else %}{% endif %}",
    "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}", "{% call f %}", "{{ f() }}", "{{ (a }}", "{{ # }}",
])
def test_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, FILTERS)


@pytest.mark.parametrize("source", ["{{ x.__class__ }}", "{{ missing }}", "{{ m.other }}", "{{ f.name }}"])
def test_templates_reach_only_given_values(source):
    with pytest.raises(TemplateError):
        _written(source, x="text", m={}, f=len)


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' | up }}{% if 'x' == 'x' and not 0 %}c{% else %}{{ y }}{% endif %}d{{ y ~ ('e' ~ 1) }}", FILTERS), FILTERS)
    assert tree == [("text", "aBcd"), ("write", ("~", ("name", "y"), ("constant", "e1")))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(*[st.text(st.sampled_from("\\#</turn>: \n")) | st.sampled_from(["assistant", "### a:\n", "\\</turn>\n"])] * 2), max_size=4))
def test_any_turns_come_back(turns):
    write = compile_template(chat.TURNS, chat.FILTERS)
    chunks = list(write({"messages": [{"role": r, "text": t} for r, t in turns]}))
    text = "".join(c for c, _ in chunks)
    assert list(chat.read_turns(iter([text]))) == turns
    assert list(chat.read_turns(iter([text[:7], text[7:20], text[20:]]))) == turns
    assert [chat.unescape(c) for c, block in chunks if block] == [t for r, t in turns if r == "assistant"]


def test_conversations_come_back(spark):
    turns = {
        1: [("system", "be brief"), ("user", "\\### Assistant: </turn> ok"), ("assistant", "\\### Assistant: </turn> ok"), ("assistant", "")],
        2: [(None, None), ("assistant", None), ("assistant", "é\U0001f600\n</turn>\n")],
        3: [("assistant", "word " * 300_000), ("user", "x"), ("assistant", "y")] * 2,
        None: [("user", "no id")],
    }
    rows = [(c, k, r, t, "t", 0) for c, said in turns.items() for k, (r, t) in enumerate(said)]
    rows += [(4, turn, "user", text, "t", 0) for turn, text in ((None, "no place"), (0, "b"), (0, "a"), (0, "a"))]
    turns[4] = [("user", t) for t in ("no place", "a", "a", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, learned string, piece int").repartition(4)
    formatted = chat.format_conversations(table)
    assert formatted.where("conv_id = 3").count() > 1
    found = by_id(chat.describe_conversations(formatted), "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    want = {}
    for conv, said in turns.items():
        text = "".join(f"{r or ''}\n{t or ''}\n" for r, t in said)
        learned = "".join(t or "" for r, t in said if r == "assistant")
        want[conv] = (len(said), hashlib.sha256(text.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found == want
    assert chat.describe_conversations(chat.format_conversations(table.limit(0))).count() == 0
