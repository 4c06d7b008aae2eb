"""A small template language for prompts, compiled to Python closures.

Text stands as it is.  ``{{ value }}`` writes a value, ``{% for x in list %}``
with ``{% endfor %}`` repeats, ``{% if %}``, ``{% elif %}``, ``{% else %}`` and
``{% endif %}`` choose, and ``{% generation %}`` with ``{% endgeneration %}``
marks text that a model is to learn.  Values are strings, whole numbers,
names, fields (``message.role``, ``message["role"]``), ``~`` to join texts,
``==``, ``!=``, ``and``, ``or``, ``not``, parentheses, and filters after ``|``.
In a loop, ``loop.index``, ``loop.first`` and ``loop.last`` are known.

A template sees only the values and filters it is given: fields are looked up
in dictionaries, never on Python objects, and nothing can be called.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

Scope = dict[str, Any]
#: Written text, and the number of the generation block it belongs to, or 0.
Chunk = tuple[str, int]

TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
TOKENS = re.compile(r"""\s*(?:(\d+)|("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[~|.()\[\]]))""")
WORDS = {"and", "or", "not", "in"}


class TemplateError(ValueError):
    """The template is not well formed, or uses a name or field that is not there."""


class _Expression:
    """Reads one expression into nested tuples: ``("constant", value)``, ``("name", name)``, ``("~", a, b)`` and so on."""

    def __init__(self, text: str, filters: dict[str, Callable]) -> None:
        self.tokens, self.filters, at = [], filters, 0
        text = text.strip()
        while at < len(text):
            if not (found := TOKENS.match(text, at)):
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next word or sign if it is one of ``wanted``."""
        if self.at < len(self.tokens) and (self.tokens[self.at][2] or self.tokens[self.at][3]) in wanted:
            self.at += 1
            return self.tokens[self.at - 1][2] or self.tokens[self.at - 1][3]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing")

    def name(self) -> str:
        word = self.tokens[self.at][2] if self.at < len(self.tokens) else None
        if not word or word in WORDS:
            raise TemplateError("a name is missing")
        self.at += 1
        return word

    def whole(self) -> tuple:
        found = self.binary(0)
        if self.at < len(self.tokens):
            raise TemplateError("an expression goes on after its end")
        return found

    def binary(self, level: int) -> tuple:
        """Signs of one strength after another, from the weakest."""
        signs = [("or",), ("and",), ("==", "!="), ("~",)]
        if level == 2 and self.take("not"):
            return ("not", self.binary(2))
        if level == len(signs):
            return self.value()
        left = self.binary(level + 1)
        while sign := self.take(*signs[level]):
            left = (sign, left, self.binary(level + 1))
        return left

    def value(self) -> tuple:
        if self.take("("):
            found = self.binary(0)
            self.need(")")
        else:
            number, text = self.tokens[self.at][:2] if self.at < len(self.tokens) else (None, None)
            if number or text:
                self.at += 1
                found = ("constant", int(number) if number else text[1:-1])
            else:
                found = ("name", self.name())
        while sign := self.take(".", "[", "|"):
            if sign == ".":
                found = ("field", found, ("constant", self.name()))
            elif sign == "[":
                found = ("field", found, self.binary(0))
                self.need("]")
            elif (name := self.name()) in self.filters:
                found = ("filter", found, name)
            else:
                raise TemplateError(f"there is no filter {name!r}")
        return found


def parse(source: str, filters: dict[str, Callable]) -> list[tuple]:
    """The syntax tree: ``text``, ``write``, ``for``, ``if`` and ``generation`` statements in order."""
    body: list[tuple] = []
    # Open blocks with the list that text goes to once they end.
    blocks: list[tuple[str, list[tuple]]] = []
    at = 0
    for tag in TAGS.finditer(source):
        body.append(("text", source[at : tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            body.append(("write", _Expression(tag[1], filters).whole()))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        opened = blocks[-1][0] if blocks else None
        if word == "for":
            loop = _Expression(rest, filters)
            name = loop.name()
            loop.need("in")
            inner: list[tuple] = []
            body.append(("for", name, loop.whole(), inner))
        elif word == "generation":
            if any(kind == "generation" for kind, _ in blocks):
                raise TemplateError("generation blocks cannot hold one another")
            inner = []
            body.append(("generation", inner))
        elif word == "if":
            inner = []
            body.append(("if", [(_Expression(rest, filters).whole(), inner)]))
        elif word in ("elif", "else") and opened == "if":
            cases = blocks[-1][1][-1][1]
            if cases[-1][0] == ("constant", True):
                raise TemplateError("nothing can follow else")
            cases.append((_Expression(rest, filters).whole() if word == "elif" else ("constant", True), inner := []))
            body = inner
            continue
        elif opened and word == f"end{opened}":
            body = blocks.pop()[1]
            continue
        else:
            raise TemplateError(f"{word!r} has no place here")
        blocks.append((word, body))
        body = inner
    if blocks:
        raise TemplateError(f"{blocks[-1][0]!r} has no end")
    return [*body, ("text", source[at:])]


def _fold_value(node: tuple, filters: dict[str, Callable]) -> tuple:
    """Compute what does not depend on the values given."""
    kind, *parts = node
    if kind in ("constant", "name"):
        return node
    parts = [_fold_value(p, filters) if isinstance(p, tuple) else p for p in parts]
    if all(p[0] == "constant" for p in parts if isinstance(p, tuple)):
        return ("constant", _value((kind, *parts), filters)({}))
    return (kind, *parts)


def fold(body: list[tuple], filters: dict[str, Callable]) -> list[tuple]:
    """The tree with constant expressions computed, decided branches chosen and neighbouring texts joined."""
    out: list[tuple] = []

    def add(node: tuple) -> None:
        if node[0] == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + node[1])
        elif node != ("text", ""):
            out.append(node)

    for kind, *parts in body:
        if kind == "write":
            value = _fold_value(parts[0], filters)
            add(("text", _text(value[1])) if value[0] == "constant" else ("write", value))
        elif kind == "for":
            add(("for", parts[0], _fold_value(parts[1], filters), fold(parts[2], filters)))
        elif kind == "generation":
            add(("generation", fold(parts[0], filters)))
        elif kind == "if":
            cases = [(_fold_value(test, filters), fold(inner, filters)) for test, inner in parts[0]]
            cases = [c for c in cases if c[0][0] != "constant" or c[0][1]]
            if cases and cases[0][0][0] == "constant":
                for node in cases[0][1]:
                    add(node)
            elif cases:
                add(("if", cases))
        else:
            add((kind, *parts))
    return out


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _field(holder: Any, key: Any) -> Any:
    if not isinstance(holder, dict) or key not in holder:
        raise TemplateError(f"there is no field {key!r}")
    return holder[key]


def _name(scope: Scope, name: str) -> Any:
    if name not in scope:
        raise TemplateError(f"there is no value {name!r}")
    return scope[name]


def _value(node: tuple, filters: dict[str, Callable]) -> Callable[[Scope], Any]:
    """A closure that computes an expression."""
    kind, *parts = node
    if kind == "constant":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: _name(scope, name)
    a = _value(parts[0], filters)
    if kind == "not":
        return lambda scope: not a(scope)
    if kind == "filter":
        apply = filters[parts[1]]
        return lambda scope: apply(_text(a(scope)))
    b = _value(parts[1], filters)
    return {
        "field": lambda scope: _field(a(scope), b(scope)),
        "~": lambda scope: _text(a(scope)) + _text(b(scope)),
        "==": lambda scope: a(scope) == b(scope),
        "!=": lambda scope: a(scope) != b(scope),
        "and": lambda scope: a(scope) and b(scope),
        "or": lambda scope: a(scope) or b(scope),
    }[kind]


def _looped(items: Iterable) -> Iterator[tuple[Any, dict]]:
    """Each item with its place; reads one item ahead and holds no more."""
    rest = iter(items)
    index, item, end = 0, next(rest, rest), rest
    while item is not end:
        following = next(rest, end)
        index += 1
        yield item, {"index": index, "first": index == 1, "last": following is end}
        item = following


def _block(body: list[tuple], filters: dict[str, Callable]) -> Callable[[Scope, int], Iterator[Chunk]]:
    """A closure that writes the statements of a block; its second argument is the generation block it stands in."""
    steps = [_statement(node, filters) for node in body]

    def write(scope: Scope, block: int) -> Iterator[Chunk]:
        for step in steps:
            yield from step(scope, block)

    return write


def _statement(node: tuple, filters: dict[str, Callable]) -> Callable[[Scope, int], Iterable[Chunk]]:
    kind, *parts = node
    if kind == "text":
        return lambda scope, block: ((parts[0], block),)
    if kind == "write":
        value = _value(parts[0], filters)
        return lambda scope, block: ((_text(value(scope)), block),)
    if kind == "if":
        cases = [(_value(test, filters), _block(inner, filters)) for test, inner in parts[0]]
        return lambda scope, block: next((inner(scope, block) for test, inner in cases if test(scope)), ())
    if kind == "generation":
        marked = _block(parts[0], filters)

        def mark(scope: Scope, block: int) -> Iterator[Chunk]:
            scope[" generations"] = number = scope.get(" generations", 0) + 1
            return marked(scope, number)

        return mark
    name, items, inner = parts[0], _value(parts[1], filters), _block(parts[2], filters)

    def repeat(scope: Scope, block: int) -> Iterator[Chunk]:
        outer = {k: scope[k] for k in (name, "loop") if k in scope}
        for item, place in _looped(items(scope)):
            scope |= {name: item, "loop": place}
            yield from inner(scope, block)
        for k in (name, "loop"):
            scope.pop(k, None)
        scope |= outer

    return repeat


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[Scope], Iterator[Chunk]]:
    """A function from values to the text written, piece by piece, each with its generation block's number or 0."""
    write = _block(fold(parse(source, filters), filters), filters)
    return lambda values: write(dict(values), 0)
