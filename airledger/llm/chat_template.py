"""A sandboxed language for chat templates, compiled into Python closures.

    {{ expression }}                                    output
    {% for message in messages %} ... {% endfor %}      exactly once, at the top level
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}            text included in the training loss
    {# comment #}

A ``-`` inside a tag delimiter strips the whitespace on that side. Expressions use Python syntax, restricted to
literals, the caller's constants, the fields in ``FIELDS``, the functions in ``FUNCTIONS``, ``+``, ``%``, unchained
comparisons, ``and``, ``or``, ``not`` and ``x if c else y``. Nothing is passed to ``eval`` or ``getattr``, and the
message loop is the only iteration, so a template can neither access the interpreter nor run for long. Rendering is
stateless across turns, which lets different tasks render parts of the same conversation.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

FIELDS = {"message": ("role", "text"), "loop": ("index0", "first", "last", "length")}
FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_TAG = re.compile(r"\{([{%#])(-?)(.*?)(-?)([}%#])\}", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox doesn't support."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or statement."""

    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Block:
    statements: tuple = ()


@dataclass(frozen=True)
class Generation:
    body: Block


@dataclass
class RenderContext:
    """Rendering state: the current turn's fields, the output buffer and the code point spans of generation blocks."""

    fields: dict = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class Template:
    """A compiled template. ``trees`` holds the constant-folded ASTs of the sections before, in and after the loop."""

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        self.trees = tuple(map(fold, _Parser(source, constants or {}).sections()))
        self._opening, self._turn, self._closing = map(_compile_node, self.trees)
        try:
            self.render(
                [(role, role) for role in ("system", "user", "assistant")], 0, 3
            )
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(str(error)) from error

    def render(
        self, turns: Iterable[tuple[str, str]], start: int, length: int
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the text and its loss spans.

        ``start`` is the index of the first given turn, and ``length`` is the number of turns in the whole conversation.
        """
        ctx = RenderContext()
        for index, (role, text) in enumerate(turns, start):
            first, last = index == 0, index == length - 1
            ctx.fields = {
                "role": role,
                "text": text,
                "index0": index,
                "first": first,
                "last": last,
                "length": length,
            }
            if first:
                self._opening(ctx)
            self._turn(ctx)
            if last:
                self._closing(ctx)
        return "".join(ctx.pieces), ctx.loss_spans


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize the source into (keyword, argument) pairs. The keyword is "" for plain text and "{{" for output."""
    position, trim_start = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if (
            "{{" in text
            or "{%" in text
            or tag
            and tag[1] + tag[5] not in ("{}", "%%", "##")
        ):
            raise TemplateError(f"A tag after position {position} isn't closed")
        text = text.lstrip() if trim_start else text
        yield "", text.rstrip() if tag and tag[2] else text
        if tag:
            position, trim_start = tag.end(), bool(tag[4])
            if tag[1] == "{":
                yield "{{", tag[3]
            elif tag[1] == "%":
                keyword, _, argument = tag[3].strip().partition(" ")
                yield keyword or tag[0], argument
    yield "the end", ""


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, object]):
        self._tokens = _tokens(source)
        self._constants = constants
        self._in_loop = self._in_generation = False

    def sections(self) -> tuple[Block, Block, Block]:
        opening, _, header = self._block("for")
        if header.split() != ["message", "in", "messages"]:
            raise TemplateError("The loop must read: for message in messages")
        self._in_loop = True
        loop_body = self._block("endfor")[0]
        self._in_loop = False
        return opening, loop_body, self._block("the end")[0]

    def _block(self, *terminators: str) -> tuple[Block, str, str]:
        """Parse statements up to a terminator keyword and return the block, that keyword and its argument."""
        statements = []
        while True:
            keyword, argument = next(self._tokens)
            match keyword:
                case _ if keyword in terminators:
                    return Block(tuple(statements)), keyword, argument
                case "":
                    statements.append(Output(Constant(argument)))
                case "{{":
                    statements.append(Output(self._expression(argument)))
                case "if":
                    statements.append(self._conditional(argument))
                case "generation" if not self._in_generation:
                    self._in_generation = True
                    statements.append(Generation(self._block("endgeneration")[0]))
                    self._in_generation = False
                case _:
                    raise TemplateError(
                        f"Found {keyword} where {' or '.join(terminators)} was expected"
                    )

    def _conditional(self, test: str) -> Conditional:
        then, keyword, argument = self._block("elif", "else", "endif")
        if keyword == "elif":
            return Conditional(
                self._expression(test), then, Block((self._conditional(argument),))
            )
        return Conditional(
            self._expression(test),
            then,
            self._block("endif")[0] if keyword == "else" else Block(),
        )

    def _expression(self, source: str) -> object:
        try:
            return self._translate(ast.parse(f"({source})", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"Can't read {source!r}") from error

    def _translate(self, node: ast.expr) -> object:
        def build_call(function: Callable, *arguments: ast.expr) -> Call:
            return Call(function, tuple(map(self._translate, arguments)))

        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case ast.Attribute(
                ast.Name(owner), name
            ) if self._in_loop and name in FIELDS.get(owner, ()):
                return Field(name)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return build_call(FUNCTIONS[name], argument)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(ast.Not(), operand):
                return build_call(_OPERATORS[ast.Not], operand)
            case ast.Tuple(items) | ast.List(items) if items:
                return build_call(lambda *values: values, *items)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(self._translate, (test, then, otherwise)))
            case ast.BoolOp(op, [first, *others]):
                first, rest = map(
                    self._translate,
                    (first, ast.BoolOp(op, others) if others[1:] else others[0]),
                )
                return (
                    Conditional(first, rest, first)
                    if isinstance(op, ast.And)
                    else Conditional(first, first, rest)
                )
        raise TemplateError(f"{ast.unparse(node)} isn't available here")


def fold(node: object) -> object:
    """Fold constant expressions, eliminate dead branches and merge adjacent constant output."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Output(child) | Generation(child):
            return type(node)(fold(child))
        case Block(statements):
            folded = []
            for child in map(fold, statements):
                for statement in (
                    child.statements if isinstance(child, Block) else [child]
                ):
                    match folded[-1:], statement:
                        case _, Output(Constant("")):
                            pass
                        case [Output(Constant(previous))], Output(Constant(current)):
                            folded[-1] = Output(Constant(f"{previous}{current}"))
                        case _:
                            folded.append(statement)
            return Block(tuple(folded))
    return node


def _compile_node(node: object) -> Callable[[RenderContext], object]:
    match node:
        case Constant(value):
            return lambda ctx: value
        case Field(name):
            return lambda ctx: ctx.fields[name]
        case Call(function, arguments):
            arg_fns = list(map(_compile_node, arguments))
            return lambda ctx: function(*[arg_fn(ctx) for arg_fn in arg_fns])
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = map(_compile_node, (test, then, otherwise))
            return lambda ctx: then_fn(ctx) if test_fn(ctx) else else_fn(ctx)
        case Output(value):
            value_fn = _compile_node(value)
            return lambda ctx: ctx.write(str(value_fn(ctx)))
        case Block(statements):
            statement_fns = list(map(_compile_node, statements))
            return lambda ctx: [statement_fn(ctx) for statement_fn in statement_fns]
        case Generation(body):
            body_fn = _compile_node(body)

            def render_generation(ctx: RenderContext) -> None:
                start = ctx.length
                body_fn(ctx)
                ctx.loss_spans.append((start, ctx.length))

            return render_generation
    raise TypeError(f"{node!r} is no syntax tree")
