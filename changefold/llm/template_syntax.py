"""Parser and syntax tree for chat templates, which use a small, sandboxed, Jinja-like language.

    {{ value }}    {# comment #}    {% set name = value %}    {% generation %} ... {% endgeneration %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}    {% for name in list %} ... {% endfor %}

A ``-`` inside a tag delimiter strips whitespace on that side. Expressions support strings, integers, ``true``,
``false``, ``none``, lists, names, ``a.b``, ``a[b]``, ``a | filter(b)``, ``a if test else b`` and the operators in
``_PRECEDENCE``. The only supported function call is ``raise_exception(message)``.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox rules or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, filter or lookup whose arguments are all evaluated eagerly."""

    function: str
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or statement. Only the selected branch is evaluated."""

    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class ShortCircuit:
    """An ``and`` or ``or`` expression. Evaluates to ``left`` if its truthiness equals ``stops_at``, else ``right``."""

    stops_at: bool
    left: Node
    right: Node


@dataclass(frozen=True)
class Emit:
    value: Node


@dataclass(frozen=True)
class Assign:
    name: str
    value: Node


@dataclass(frozen=True)
class Loop:
    name: str
    source: Node
    body: Node


@dataclass(frozen=True)
class Generation:
    """Marks the output of its body as a training target for the model."""

    body: Node


@dataclass(frozen=True)
class Block:
    statements: tuple[Node, ...]


Node = (
    Constant
    | Name
    | Apply
    | Conditional
    | ShortCircuit
    | Emit
    | Assign
    | Loop
    | Generation
    | Block
)

_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in", "not")
_PRECEDENCE = {
    "if": 1,
    "or": 2,
    "and": 3,
    **dict.fromkeys(_COMPARISONS, 5),
    "+": 6,
    "-": 6,
    "~": 7,
    "%": 8,
}
_NOT_PRECEDENCE = 4
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
_TAG_START = re.compile(r"\s*\{([{%#])-|\{([{%#])")
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_TOKEN = re.compile(
    r"""\s*(?:-([}%]\})\s*|([}%]\}|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|[=!<>]=|\S))"""
)
_END_OF_TEMPLATE = "the end of the template"


def parse(source: str) -> Block:
    """Parse a template into a syntax tree."""
    return _Parser(list(_tokenize(source))).template()


def _tokenize(source: str) -> Iterator[str | Constant]:
    """Yield text between tags as ``Constant`` nodes, and tag delimiters and contents as string tokens."""
    pos = 0
    while tag_start := _TAG_START.search(source, pos):
        yield Constant(source[pos : tag_start.start()])
        tag_type = tag_start[1] or tag_start[2]
        pos = tag_start.end()
        if tag_type == "#":
            if not (comment_end := _COMMENT_END.search(source, pos)):
                raise TemplateError("A comment is not closed.")
            pos = comment_end.end()
            continue
        yield (token := "{" + tag_type)
        while token not in ("}}", "%}"):
            if not (token_match := _TOKEN.match(source, pos)):
                raise TemplateError("A tag is not closed.")
            token = token_match[1] or token_match[2]
            pos = token_match.end()
            yield token
    yield from (Constant(source[pos:]), _END_OF_TEMPLATE)


class _Parser:
    def __init__(self, tokens: list[str | Constant]) -> None:
        self._ahead = tokens[::-1]

    def _accept(self, token: str) -> bool:
        return self._ahead[-1] == token and bool(self._ahead.pop())

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(
                    f"Expected {' '.join(tokens)}, but found {self._ahead[-1]}."
                )

    def _name(self) -> str:
        token = self._ahead.pop()
        if not token.isidentifier() or token.startswith("_"):
            raise TemplateError(f"Expected a name, but found {token}.")
        return token

    def template(self) -> Block:
        body = self._block()
        self._expect(_END_OF_TEMPLATE)
        return body

    def _block(self) -> Block:
        statements = []
        while True:
            match self._ahead[:-3:-1]:
                case [Constant(), *_]:
                    statements.append(Emit(self._ahead.pop()))
                case ["{{", _]:
                    self._expect("{{")
                    statements.append(Emit(self._value_before("}}")))
                case ["{%", "set" | "if" | "for" | "generation" as keyword]:
                    self._expect("{%", keyword)
                    statements.append(self._statement(keyword))
                case ["{%", keyword] if keyword not in (
                    "elif",
                    "else",
                    "endif",
                    "endfor",
                    "endgeneration",
                ):
                    raise TemplateError(f"There is no tag {keyword}.")
                case _:
                    return Block(tuple(statements))

    def _statement(self, keyword: str) -> Node:
        if keyword == "set":
            name = self._name()
            self._expect("=")
            return Assign(name, self._value_before("%}"))
        if keyword == "for":
            name = self._name()
            self._expect("in")
            statement = Loop(name, self._value_before("%}"), self._block())
        elif keyword == "generation":
            self._expect("%}")
            statement = Generation(self._block())
        else:
            statement = self._branches()
        self._expect("{%", f"end{keyword}", "%}")
        return statement

    def _branches(self) -> Conditional:
        test = self._value_before("%}")
        then = self._block()
        match self._ahead[:-3:-1]:
            case ["{%", "elif"]:
                self._expect("{%", "elif")
                return Conditional(test, then, self._branches())
            case ["{%", "else"]:
                self._expect("{%", "else", "%}")
                return Conditional(test, then, self._block())
        return Conditional(test, then, Block(()))

    def _value_before(self, terminator: str) -> Node:
        expr = self._value()
        self._expect(terminator)
        return expr

    def _values_before(self, terminator: str) -> tuple[Node, ...]:
        exprs = []
        while not self._accept(terminator):
            if exprs:
                self._expect(",")
            exprs.append(self._value())
        return tuple(exprs)

    def _value(self, min_precedence: int = 0) -> Node:
        """Parse an expression by precedence climbing, consuming only operators strictly above ``min_precedence``."""
        expr = (
            Apply("not", (self._value(_NOT_PRECEDENCE),))
            if self._accept("not")
            else self._operand()
        )
        while (precedence := _PRECEDENCE.get(self._ahead[-1], 0)) > min_precedence:
            operator = self._ahead.pop()
            if operator == "if":
                expr = Conditional(
                    self._value(precedence),
                    expr,
                    self._value() if self._accept("else") else Constant(None),
                )
            elif operator in ("and", "or"):
                expr = ShortCircuit(operator == "or", expr, self._value(precedence))
            elif operator == "not":
                self._expect("in")
                expr = Apply("not", (Apply("in", (expr, self._value(precedence))),))
            else:
                expr = Apply(operator, (expr, self._value(precedence)))
        return expr

    def _operand(self) -> Node:
        expr = self._atom()
        while True:
            if self._accept("."):
                expr = Apply("[]", (expr, Constant(self._name())))
            elif self._accept("["):
                expr = Apply("[]", (expr, self._value_before("]")))
            elif self._accept("|"):
                expr = Apply(
                    f"|{self._name()}",
                    (expr, *(self._values_before(")") if self._accept("(") else ())),
                )
            else:
                return expr

    def _atom(self) -> Node:
        if self._accept("("):
            return self._value_before(")")
        if self._accept("["):
            return Apply("list", self._values_before("]"))
        if self._accept("-"):
            return Apply("-", (Constant(0), self._atom()))
        if self._accept("raise_exception"):
            self._expect("(")
            return Apply("raise_exception", (self._value_before(")"),))
        if self._ahead[-1][0] in "'\"0123456789":
            literal = self._ahead.pop()
            try:
                return Constant(ast.literal_eval(literal.replace("\n", r"\n")))
            except (SyntaxError, ValueError) as error:
                raise TemplateError(
                    f"{literal} is neither a string nor a number."
                ) from error
        name = self._name()
        return (
            Constant(_KEYWORD_VALUES[name.lower()])
            if name.lower() in _KEYWORD_VALUES
            else Name(name)
        )
