"""Chat template compiler: parses source into a syntax tree, folds constants, then builds nested Python closures.

A template is text with the following tags. A ``-`` inside a tag delimiter strips whitespace on that side::

    {{ expression }}
    {% for message in messages %} ... {% endfor %}          exactly once, at the top level
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}                the text the model is trained to generate

Expressions are a subset of Python's: literals, tuples, ``+``, ``-``, ``%``, comparisons, ``and``, ``or``,
``not``, ``a if test else b``, the ``FUNCTIONS``, the caller's constants and, in the loop, the ``TURN_FIELDS``.
All other syntax is rejected and source is never passed to ``eval``, so a template cannot access object
attributes and its running time is bounded by its size.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from wordweir.errors import WordweirError

TURN_FIELDS = ("message.role", "message.text", "loop.index", "loop.first", "loop.last")
FUNCTIONS = {
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "trim": str.strip,
    "length": len,
}

_TAG_PATTERN = re.compile(
    r"(?:\s*\{([{%])-|\{([{%]))(.*?)(?:-([}%])\}\s*|([}%])\})", re.DOTALL
)
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Restrict % to integers, since string formatting can allocate unbounded memory.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(WordweirError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree.

    Expressions are ``constant``, ``field``, ``call`` and ``if``. Statements are ``text``, ``print``, ``block``,
    ``if``, ``generation`` and ``loop``.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


@dataclass
class RenderBuffer:
    """Accumulates rendered output and the half-open code point ranges inside generation tags."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


# Takes a turn's values in TURN_FIELDS order. Statements write to the buffer; expressions return a value.
Closure = Callable[[Sequence[Any], RenderBuffer], Any]


@dataclass(frozen=True)
class CompiledTemplate:
    """Closures that render the text before the first turn, each turn, and the text after the last turn."""

    opening: Closure
    turn: Closure
    closing: Closure


def compile_template(
    source: str, constants: Mapping[str, Any], escape: Callable[[str], str]
) -> CompiledTemplate:
    """Compile a template. Constant output is written verbatim; turn-dependent values are passed through ``escape``."""
    statements = fold(parse(source, constants)).children
    loop_indices = [
        index for index, statement in enumerate(statements) if statement.kind == "loop"
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over the messages, at its top level"
        )
    opening = Node("block", None, statements[: loop_indices[0]])
    closing = Node("block", None, statements[loop_indices[0] + 1 :])
    (turn,) = statements[loop_indices[0]].children
    if _contains_kind(opening, "field") or _contains_kind(closing, "field"):
        raise TemplateError("message and loop are known only inside the loop")
    return CompiledTemplate(
        *(_compile_node(part, escape) for part in (opening, turn, closing))
    )


def parse(source: str, constants: Mapping[str, Any]) -> Node:
    """Parse a template into a syntax tree."""
    tokens = _tokenize(source)

    def parse_block(*end_tags: str) -> tuple[Node, str, str]:
        statements = []
        for tag, content in tokens:
            if tag in end_tags:
                return Node("block", None, tuple(statements)), tag, content
            statements.append(parse_statement(tag, content))
        raise TemplateError(f"{end_tags[-1]} is missing")

    def parse_statement(tag: str, content: str) -> Node:
        match tag, content.split():
            case "<text>", _:
                return Node("text", content)
            case "<print>", _:
                return Node("print", None, (_parse_expression(content, constants),))
            case "for", ["message", "in", "messages"]:
                return Node("loop", None, parse_block("endfor")[:1])
            case "generation", []:
                return Node("generation", None, parse_block("endgeneration")[:1])
            case "if", _:
                then, end_tag, condition = parse_block("elif", "else", "endif")
                otherwise = (
                    parse_statement("if", condition)
                    if end_tag == "elif"
                    else parse_block("endif")[0] if end_tag == "else" else None
                )
                return Node(
                    "if",
                    None,
                    (
                        _parse_expression(content, constants),
                        then,
                        otherwise or Node("block"),
                    ),
                )
        raise TemplateError(f"unexpected {tag} {content}".strip())

    return parse_block("<end>")[0]


def fold(node: Node) -> Node:
    """Apply constant folding: evaluate calls on constants, remove dead branches and merge adjacent text."""
    if node.kind == "if" and (condition := fold(node.children[0])).kind == "constant":
        return fold(node.children[1 if condition.value else 2])
    children = tuple(map(fold, node.children))
    all_constant = all(child.kind == "constant" for child in children)
    if node.kind == "call" and all_constant:
        try:
            return Node("constant", node.value(*(child.value for child in children)))
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"a constant expression fails: {error}") from error
    if node.kind == "print" and all_constant:
        return Node("text", str(children[0].value))
    if node.kind == "block":
        merged: list[Node] = []
        for child in children:
            for statement in child.children if child.kind == "block" else [child]:
                can_merge = merged and merged[-1].kind == statement.kind == "text"
                merged.append(
                    Node("text", merged.pop().value + statement.value)
                    if can_merge
                    else statement
                )
        children = tuple(merged)
    return Node(node.kind, node.value, children)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    position = 0
    for tag in _TAG_PATTERN.finditer(source):
        if tag.start() > position:
            yield "<text>", source[position : tag.start()]
        position = tag.end()
        brackets = (tag[1] or tag[2]) + (tag[4] or tag[5])
        body = tag[3].strip()
        if brackets not in ("{}", "%%"):
            raise TemplateError(f"the brackets of {tag[0]!r} do not match")
        yield (
            ("<print>", body)
            if brackets == "{}"
            else re.fullmatch(r"(\w*)\s*(.*)", body, re.DOTALL).groups()
        )
    if re.search(r"\{[{%]", source[position:]):
        raise TemplateError("a tag is not closed")
    if position < len(source):
        yield "<text>", source[position:]
    yield "<end>", ""


def _parse_expression(source: str, constants: Mapping[str, Any]) -> Node:
    def build_call(function: Callable, *operands: ast.expr) -> Node:
        return Node("call", function, tuple(map(convert, operands)))

    def convert(expr: ast.expr) -> Node:
        match expr:
            case ast.Constant(str() | int() as value):
                return Node("constant", value)
            case ast.Name(name) if isinstance(constants.get(name), (str, int)):
                return Node("constant", constants[name])
            case ast.Attribute(ast.Name(owner), name) if (
                f"{owner}.{name}" in TURN_FIELDS
            ):
                return Node("field", TURN_FIELDS.index(f"{owner}.{name}"))
            case ast.Tuple(items) | ast.List(items):
                return build_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return build_call(FUNCTIONS[name], argument)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_call(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], left, right)
            case ast.BoolOp(ast.And(), operands):
                return build_call(
                    lambda *values: next(
                        (value for value in values if not value), values[-1]
                    ),
                    *operands,
                )
            case ast.BoolOp(ast.Or(), operands):
                return build_call(
                    lambda *values: next(
                        (value for value in values if value), values[-1]
                    ),
                    *operands,
                )
            case ast.IfExp(condition, then, otherwise):
                return Node(
                    "if", None, (convert(condition), convert(then), convert(otherwise))
                )
        raise TemplateError(f"{ast.unparse(expr)!r} is not allowed in a template")

    try:
        return convert(ast.parse(source, mode="eval").body)
    except (SyntaxError, ValueError, RecursionError) as error:
        raise TemplateError(f"{source!r} is no expression") from error


def _contains_kind(node: Node, kind: str) -> bool:
    return node.kind == kind or any(
        _contains_kind(child, kind) for child in node.children
    )


def _compile_node(node: Node, escape: Callable[[str], str]) -> Closure:
    value = node.value
    children = [_compile_node(child, escape) for child in node.children]

    def render_block(turn: Sequence[Any], out: RenderBuffer) -> None:
        for child in children:
            child(turn, out)

    def render_generation(turn: Sequence[Any], out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.spans)
        render_block(turn, out)
        # Replace spans from nested generation tags with the enclosing span.
        out.spans[num_prior_spans:] = (
            [(start, out.length)] if out.length > start else []
        )

    match node.kind:
        case "constant":
            return lambda turn, out: value
        case "field":
            return lambda turn, out: turn[value]
        case "call":
            return lambda turn, out: value(*[child(turn, out) for child in children])
        case "if":
            return lambda turn, out: children[1 if children[0](turn, out) else 2](
                turn, out
            )
        case "text":
            return lambda turn, out: out.write(value)
        case "print":
            return lambda turn, out: out.write(escape(str(children[0](turn, out))))
        case "block":
            return render_block
        case "generation":
            return render_generation
    raise TemplateError("a loop cannot stand inside another tag")
