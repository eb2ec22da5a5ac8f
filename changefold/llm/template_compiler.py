"""Compile a chat template by validating its syntax tree, folding constants and converting each node to a closure.

Templates are sandboxed by the ``_FUNCTIONS`` allowlist. They cannot access attributes, methods, modules or ``eval``.

Long conversations are rendered in parts by separate tasks. The result matches rendering the whole conversation at
once, because a ``set`` inside a loop is scoped to one iteration and ``messages`` may only be used in three ways: in a
single outermost loop, as ``messages[0]``, and as ``messages | length``.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from changefold.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Emit,
    Generation,
    Loop,
    Name,
    Node,
    ShortCircuit,
    TemplateError,
    parse,
)


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Return an item from a mapping or sequence, or ``None`` if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, tuple | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


def _raise_template_error(message: object) -> None:
    raise TemplateError(message)


_FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *items: items,
    "raise_exception": _raise_template_error,
    "|length": len,
    "|default": lambda value, fallback: fallback if value is None else value,
    "|join": lambda items, separator="": _to_text(separator).join(map(_to_text, items)),
    "|trim": lambda value: _to_text(value).strip(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
}

_MESSAGES = Name("messages")
_OPENING = Name("messages[0]")
_TOTAL = Name("messages | length")
_CONVERSATION_REWRITES = {
    Apply("[]", (_MESSAGES, Constant(0))): _OPENING,
    Apply("|length", (_MESSAGES,)): _TOTAL,
}


class Part(NamedTuple):
    """A contiguous slice of a conversation's messages, starting at offset ``skipped``.

    ``total`` and ``opening`` are the message count and first message of the full conversation.
    """

    messages: Sequence[dict]
    skipped: int
    total: int
    opening: dict | None

    @classmethod
    def whole(cls, messages: Sequence[dict]) -> "Part":
        """Create a part that covers an entire conversation."""
        return cls(messages, 0, len(messages), messages[0] if messages else None)


@dataclass
class _Output:
    muted: bool
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


Closure = Callable[[dict, _Output], object]


@dataclass(frozen=True)
class Template:
    """A compiled template."""

    tree: Node
    _run: Closure

    @property
    def reads_opening(self) -> bool:
        """Whether every part needs the conversation's first message."""
        return _OPENING in _walk(self.tree)

    def render(self, part: Part) -> tuple[str, list[tuple[int, int]]]:
        """Render a part, returning its text and the code point ranges emitted by generation blocks."""
        output = _Output(muted=part.skipped > 0)
        self._run(
            {
                _MESSAGES.name: part,
                _OPENING.name: part.opening,
                _TOTAL.name: part.total,
            },
            output,
        )
        return "".join(output.pieces), output.generated


def compile_template(
    source: str, **constants: str | int | bool | tuple | None
) -> Template:
    """Compile a template with the given constants. Undefined names evaluate to ``none`` and render as empty text."""
    tree = parse(source)
    for node in _walk(tree):
        match node:
            case Apply(function) if function not in _FUNCTIONS:
                raise TemplateError(f"There is no filter {function[1:]}.")
            case Assign(name) | Loop(name) if name in constants or name in (
                _MESSAGES.name,
                "loop",
            ):
                raise TemplateError(f"{name} cannot be given a new value.")
            case Generation(body) if any(
                isinstance(descendant, Generation) for descendant in _walk(body)
            ):
                raise TemplateError("Generation blocks cannot be nested.")
    tree = fold_constants(tree, constants)
    _validate_messages_usage(list(_walk(tree)))
    return Template(tree, _compile_node(tree))


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for field_value in vars(node).values():
        for child in field_value if isinstance(field_value, tuple) else (field_value,):
            if isinstance(child, Node):
                yield from _walk(child)


def _validate_messages_usage(nodes: list[Node]) -> None:
    loops = [node for node in nodes if isinstance(node, Loop)]
    allowed_references = any(loop.source == _MESSAGES for loop in loops)
    if nodes.count(_MESSAGES) > allowed_references or any(
        _MESSAGES in _walk(loop.body) for loop in loops
    ):
        raise TemplateError(
            "Use messages only in one outermost loop, as messages[0], or as messages | length."
        )


def _apply(function: str, arguments: Sequence) -> object:
    try:
        return _FUNCTIONS[function](*arguments)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"Cannot apply {function}: {error}") from error


def fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text literals."""
    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            return _fold_call(
                Apply(
                    function,
                    tuple(
                        fold_constants(argument, constants) for argument in arguments
                    ),
                )
            )
        case Conditional(test, then, otherwise):
            test, then, otherwise = (
                fold_constants(child, constants) for child in (test, then, otherwise)
            )
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else Conditional(test, then, otherwise)
            )
        case ShortCircuit(stops_at, left, right):
            left = fold_constants(left, constants)
            right = fold_constants(right, constants)
            if isinstance(left, Constant):
                return left if bool(left.value) == stops_at else right
            return ShortCircuit(stops_at, left, right)
        case Emit(value):
            return Emit(fold_constants(value, constants))
        case Assign(name, value):
            return Assign(name, fold_constants(value, constants))
        case Loop(name, source, body):
            return Loop(
                name, fold_constants(source, constants), fold_constants(body, constants)
            )
        case Generation(body):
            return Generation(fold_constants(body, constants))
        case Block(statements):
            return _flatten_statements(
                [fold_constants(statement, constants) for statement in statements]
            )
    return node


def _fold_call(call: Apply) -> Node:
    if not all(isinstance(argument, Constant) for argument in call.arguments):
        return _CONVERSATION_REWRITES.get(call, call)
    try:
        return Constant(
            _apply(call.function, [argument.value for argument in call.arguments])
        )
    except TemplateError:
        # Defer the error to render time, since this call may never be reached.
        return call


def _flatten_statements(statements: Sequence[Node]) -> Block:
    flattened: list[Node] = []
    for node in statements:
        for statement in node.statements if isinstance(node, Block) else (node,):
            match flattened[-1:], statement:
                case _, Emit(Constant("" | None)):
                    pass
                case [Emit(Constant(previous))], Emit(Constant(value)):
                    flattened[-1] = Emit(Constant(_to_text(previous) + _to_text(value)))
                case _:
                    flattened.append(statement)
    return Block(tuple(flattened))


def _compile_node(node: Node) -> Closure:
    match node:
        case Constant(value):
            return lambda scope, output: value
        case Name(name):
            return lambda scope, output: scope.get(name)
        case Apply(function, arguments):
            operands = [_compile_node(argument) for argument in arguments]
            return lambda scope, output: _apply(
                function, [operand(scope, output) for operand in operands]
            )
        case Conditional():
            test = _compile_node(node.test)
            then = _compile_node(node.then)
            otherwise = _compile_node(node.otherwise)
            return lambda scope, output: (then if test(scope, output) else otherwise)(
                scope, output
            )
        case ShortCircuit(stops_at):
            left = _compile_node(node.left)
            right = _compile_node(node.right)
            return lambda scope, output: (
                result
                if bool(result := left(scope, output)) == stops_at
                else right(scope, output)
            )
        case Assign(name):
            evaluate = _compile_node(node.value)
            return lambda scope, output: scope.update({name: evaluate(scope, output)})
        case Block(statements):
            steps = [_compile_node(statement) for statement in statements]
            return lambda scope, output: [step(scope, output) for step in steps]
        case Emit(value):
            return _compile_emit(_compile_node(value))
        case Generation(body):
            return _compile_generation(_compile_node(body))
        case Loop(name, source, body):
            return _compile_loop(
                name,
                _compile_node(source),
                _compile_node(body),
                over_messages=source == _MESSAGES,
            )


def _compile_emit(evaluate: Closure) -> Closure:
    def emit(scope: dict, output: _Output) -> None:
        if not output.muted:
            output.pieces.append(_to_text(evaluate(scope, output)))
            output.length += len(output.pieces[-1])

    return emit


def _compile_generation(body: Closure) -> Closure:
    def record_generation_span(scope: dict, output: _Output) -> None:
        start = output.length
        body(scope, output)
        if output.length > start:
            output.generated.append((start, output.length))

    return record_generation_span


def _compile_loop(
    name: str, source: Closure, body: Closure, over_messages: bool
) -> Closure:
    def run_loop(
        scope: dict, output: _Output, items: Sequence, offset: int, total: int
    ) -> None:
        for i, item in enumerate(items, offset):
            loop = {
                "index": i + 1,
                "index0": i,
                "first": i == 0,
                "last": i == total - 1,
                "length": total,
            }
            body(scope | {name: item, "loop": loop}, output)

    def loop_over_list(scope: dict, output: _Output) -> None:
        items = source(scope, output) or ()
        run_loop(scope, output, items, 0, _apply("|length", [items]))

    def loop_over_messages(scope: dict, output: _Output) -> None:
        """Render a part's messages. Only the first part emits text before the loop, and only the last part after it."""
        part, output.muted = source(scope, output), False
        run_loop(scope, output, part.messages, part.skipped, part.total)
        output.muted = part.skipped + len(part.messages) < part.total

    return loop_over_messages if over_messages else loop_over_list
