"""A small sandboxed template language for chat formats, compiled to Python closures.

    {% for m in messages %}[{{ m.role | escape }}] {{ m.text | escape }}{% endfor %}

A template has text, ``{{ expression }}`` and the blocks ``for``, ``if`` / ``elif`` /
``else`` and ``generation``, which marks what a model is trained to write.  Expressions
have names, fields of rows, quoted strings, ``==``, ``!=``, ``+``, ``not``, ``and``, ``or``
and filters.  They reach nothing but the values and filters that the caller passes in.

Rendering is lazy: it yields one piece of text after the other and takes one message at a
time, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

Values = dict[str, Any]
Renderer = Callable[[Values], Iterator[tuple[str, bool]]]
Filters = dict[str, Callable[[str], str]]

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[.|+()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not well formed, or uses a name or filter that it was not given."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: Any
    name: str


@dataclass(frozen=True)
class Filtered:
    of: Any
    name: str


@dataclass(frozen=True)
class Operation:
    """``not`` has no left side."""

    sign: str
    left: Any
    right: Any


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: Any
    body: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_OPERATIONS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: str(a) + str(b),
    "not": lambda _, b: not b,
}
#: Signs that bind ever more strongly.
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


class _Expression:
    def __init__(self, text: str):
        self.tokens, at = [], 0
        while text[at:].strip():
            if not (found := _TOKENS.match(text, at)):
                raise TemplateError(f"can't read: {text[at:].strip()}")
            self.tokens.append(found[0].strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def name(self) -> str:
        if not self.tokens or not re.fullmatch(r"[A-Za-z_]\w*", self.tokens[0]):
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)

    def whole(self) -> Any:
        value = self.level(0)
        if self.tokens:
            raise TemplateError(f"can't read from: {self.tokens[0]}")
        return value

    def level(self, k: int) -> Any:
        if k == len(_LEVELS):
            return self.single()
        value = self.level(k + 1)
        while sign := self.take(*_LEVELS[k]):
            value = Operation(sign, value, self.level(k + 1))
        return value

    def single(self) -> Any:
        if self.take("not"):
            return Operation("not", None, self.level(2))
        if self.take("("):
            value = self.level(0)
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
        elif self.tokens and self.tokens[0][0] in "\"'":
            value = Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), self.tokens.pop(0)[1:-1], flags=re.S))
        else:
            value = Name(self.name())
        while sign := self.take(".", "|"):
            value = (Field if sign == "." else Filtered)(value, self.name())
        return value


class _Parser:
    def __init__(self, template: str):
        self.parts: list[tuple[str, str]] = []
        at = 0
        for found in _PARTS.finditer(template):
            self.parts += [("text", template[at : found.start()])] if found.start() > at else []
            self.parts.append(("value", found[1]) if found[1] is not None else ("block", found[2].strip()))
            at = found.end()
        self.parts += [("text", template[at:])] if at < len(template) else []

    def until(self, *ends: str) -> tuple[tuple, str]:
        """Statements up to a block that begins with one of the words, and that block."""
        found = []
        while self.parts:
            kind, text = self.parts.pop(0)
            if kind == "text":
                found.append(Output(Constant(text)))
            elif kind == "value":
                found.append(Output(_Expression(text).whole()))
            elif (word := text.split(maxsplit=1)[0] if text else "") in ends:
                return tuple(found), text
            else:
                found.append(self.block(word, text[len(word) :]))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(found), ""

    def block(self, word: str, rest: str) -> Any:
        if word == "for":
            head = _Expression(rest)
            name = head.name()
            if not head.take("in"):
                raise TemplateError("for needs: name in values")
            return Loop(name, head.whole(), self.until("endfor")[0])
        if word == "if":
            return self.choice(rest)
        if word == "generation":
            return Generation(self.until("endgeneration")[0])
        raise TemplateError(f"unknown block: {word}")

    def choice(self, test: str) -> Choice:
        body, end = self.until("elif", "else", "endif")
        other: tuple = ()
        if end.startswith("elif"):
            other = (self.choice(end[4:]),)
        elif end == "else":
            other, _ = self.until("endif")
        return Choice(_Expression(test).whole(), body, other)


def _fold_value(node: Any, filters: Filters) -> Any:
    """The same expression with all constant parts worked out."""
    if isinstance(node, Filtered):
        if node.name not in filters:
            raise TemplateError(f"unknown filter: {node.name}")
        of = _fold_value(node.of, filters)
        return Constant(filters[node.name](str(of.value))) if isinstance(of, Constant) else Filtered(of, node.name)
    if isinstance(node, Field):
        return Field(_fold_value(node.of, filters), node.name)
    if isinstance(node, Operation):
        left, right = node.left and _fold_value(node.left, filters), _fold_value(node.right, filters)
        if node.sign in ("and", "or") and isinstance(left, Constant):
            return right if bool(left.value) == (node.sign == "and") else left
        if node.sign in _OPERATIONS and isinstance(right, Constant) and (left is None or isinstance(left, Constant)):
            return Constant(_OPERATIONS[node.sign](left and left.value, right.value))
        return Operation(node.sign, left, right)
    return node


def _fold(body: tuple, filters: Filters) -> tuple:
    """The same statements with constant choices made and neighbouring constant texts joined."""
    out: list[Any] = []
    for node in body:
        if isinstance(node, Output):
            node = Output(_fold_value(node.value, filters))
            if isinstance(node.value, Constant) and out and isinstance(out[-1], Output) and isinstance(out[-1].value, Constant):
                node = Output(Constant(str(out.pop().value.value) + str(node.value.value)))
        elif isinstance(node, Loop):
            node = Loop(node.name, _fold_value(node.over, filters), _fold(node.body, filters))
        elif isinstance(node, Generation):
            node = Generation(_fold(node.body, filters))
        elif isinstance(node, Choice):
            test = _fold_value(node.test, filters)
            if isinstance(test, Constant):
                out += _fold(node.body if test.value else node.other, filters)
                continue
            node = Choice(test, _fold(node.body, filters), _fold(node.other, filters))
        out.append(node)
    return tuple(out)


def _value(node: Any, filters: Filters) -> Callable[[Values], Any]:
    if isinstance(node, Constant):
        return lambda values: node.value
    if isinstance(node, Name):

        def look_up(values: Values) -> Any:
            if node.name not in values:
                raise TemplateError(f"unknown name: {node.name}")
            return values[node.name]

        return look_up
    if isinstance(node, Field):
        of = _value(node.of, filters)

        def field(values: Values) -> Any:
            row = of(values)
            # Only rows have fields; attributes of Python objects stay out of reach.
            if not isinstance(row, dict) or node.name not in row:
                raise TemplateError(f"unknown field: {node.name}")
            return row[node.name]

        return field
    if isinstance(node, Filtered):
        of, change = _value(node.of, filters), filters[node.name]
        return lambda values: change(str(of(values)))
    left, right = node.left and _value(node.left, filters), _value(node.right, filters)
    if node.sign == "and":
        return lambda values: left(values) and right(values)
    if node.sign == "or":
        return lambda values: left(values) or right(values)
    work = _OPERATIONS[node.sign]
    return lambda values: work(left and left(values), right(values))


def _statement(node: Any, filters: Filters) -> Renderer:
    if isinstance(node, Output):
        value = _value(node.value, filters)

        def output(values: Values) -> Iterator[tuple[str, bool]]:
            yield str(value(values)), False

        return output
    if isinstance(node, Loop):
        over, body = _value(node.over, filters), _statements(node.body, filters)

        def loop(values: Values) -> Iterator[tuple[str, bool]]:
            for row in over(values):
                yield from body(values | {node.name: row})

        return loop
    if isinstance(node, Choice):
        test, body, other = _value(node.test, filters), _statements(node.body, filters), _statements(node.other, filters)
        return lambda values: body(values) if test(values) else other(values)
    body = _statements(node.body, filters)
    return lambda values: ((text, True) for text, _ in body(values))


def _statements(body: tuple, filters: Filters) -> Renderer:
    steps = [_statement(node, filters) for node in body]

    def run(values: Values) -> Iterator[tuple[str, bool]]:
        for step in steps:
            yield from step(values)

    return run


def compile_template(template: str, filters: Filters | None = None) -> Renderer:
    """A function from values to pieces of text, each with whether a model is trained to write it."""
    filters = filters or {}
    body, _ = _Parser(template).until()
    return _statements(_fold(body, filters), filters)
