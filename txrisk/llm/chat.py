"""Formatting conversations for training by a chat template, and reading them back.

A template is text with ``{{ expression }}`` and ``{% statement %}``:

- ``{% for name in messages %} ... {% endfor %}``, with ``loop.first``, ``loop.last`` and ``loop.index``;
- ``{% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}``;
- ``{% generation %} ... {% endgeneration %}`` around what the model shall learn to write.

Expressions have texts, numbers, names, fields (``message.role``), ``+``, comparisons,
``in``, ``and``, ``or``, ``not``, ``a if b else c`` and filters (``message.text | trim``).
They reach nothing but the message's own fields: no calls, no attributes of Python objects.

A template is parsed once into a tree, constant parts are folded, and what is left
becomes nested generators. They take the messages one by one, so a conversation never
has to fit in memory.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import text_groups

TURN, END = "<turn>", "</turn>"
#: Every turn with its role on the first line; the model learns to write the assistant's texts.
TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}" + END + "\n{% endfor %}"
)
#: Characters of formatted text in a row; a longer conversation has several.
PART_CHARS = 4 << 20
_INSIDE = "|".join(re.escape(c[1:]) for c in (TURN, END))
_UNESCAPED = re.compile(rf"(?<=<)(?=\\*(?:{_INSIDE}))")
_ESCAPED = re.compile(rf"(?<=<)\\(?=\\*(?:{_INSIDE}))")


def escape(text: str) -> str:
    """The text with a backslash inside each turn mark, and one more inside each that had some."""
    return _UNESCAPED.sub(r"\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub("", text)


def line(text: str) -> str:
    """The text on one line."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    """The text that ``line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "line": line, "trim": str.strip, "upper": str.upper, "lower": str.lower}
OPERATORS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
    ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}

Scope = dict[str, object]
#: A piece of formatted text, and whether the model shall learn to write it.
Piece = tuple[str, bool]


class Constant:
    """A part of the template whose value is known before any message."""

    def __init__(self, value: object):
        self.value = value

    def __call__(self, scope: Scope) -> object:
        return self.value


def folded(parts: list[Callable], compute: Callable[[Scope], object]) -> Callable:
    """``compute``, or its constant when all parts that it uses are constant."""
    return Constant(compute({})) if all(isinstance(p, Constant) for p in parts) else compute


def expression(node: ast.expr) -> Callable[[Scope], object]:
    """The closure of one expression; syntax that the template language lacks is an error."""
    match node:
        case ast.Constant(value=str() | int() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=ast.Name(id=name), attr=field):
            return lambda scope: scope[name][field]
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            a, b = expression(left), expression(right)
            return folded([a, b], lambda scope: a(scope) + b(scope))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            a, apply = expression(left), FILTERS[name]
            return folded([a], lambda scope: apply(a(scope)))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in OPERATORS:
            a, b, compare = expression(left), expression(right), OPERATORS[type(op)]
            return folded([a, b], lambda scope: compare(a(scope), b(scope)))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            a = expression(value)
            return folded([a], lambda scope: not a(scope))
        case ast.BoolOp(op=op, values=[first, *others]):
            a, b = expression(first), expression(others[0] if len(others) == 1 else ast.BoolOp(op, others))
            return folded([a, b], (lambda scope: a(scope) or b(scope)) if isinstance(op, ast.Or) else (lambda scope: a(scope) and b(scope)))
        case ast.IfExp(test=test, body=body, orelse=other):
            t, a, b = expression(test), expression(body), expression(other)
            return folded([t, a, b], lambda scope: a(scope) if t(scope) else b(scope))
    raise SyntaxError(f"not part of the template language: {ast.unparse(node)}")


def parse(template: str) -> list[tuple]:
    """The template's tree: ("text", text), ("value", expression), ("for", name, source, body),
    ("if", [(test, body), ...]) and ("generation", body)."""
    root: list[tuple] = []
    open_: list[tuple[str, list]] = [("", root)]
    value = lambda text: ast.parse(text.strip(), mode="eval").body
    for piece in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S):
        kind, body = open_[-1]
        if piece.startswith("{{"):
            body.append(("value", value(piece[2:-2])))
            continue
        if not piece.startswith("{%"):
            if piece:
                body.append(("text", piece))
            continue
        word, _, rest = piece[2:-2].strip().partition(" ")
        inner: list[tuple] = []
        if word == "for" and (names := re.fullmatch(r"(\w+) in (\w+)", rest.strip())):
            body.append(("for", *names.groups(), inner))
        elif word == "generation":
            body.append(("generation", inner))
        elif word == "if":
            body.append(("if", [(value(rest), inner)]))
        elif word in ("elif", "else") and kind == "if":
            open_.pop()
            open_[-1][1][-1][1].append((value(rest if word == "elif" else "1"), inner))
            word = "if"
        elif word == f"end{kind}" and kind:
            open_.pop()
            continue
        else:
            raise SyntaxError(f"not part of the template language: {piece}")
        open_.append((word, inner))
    if len(open_) > 1:
        raise SyntaxError(f"the template does not end its {open_[-1][0]}")
    return root


def _parts(nodes: list[tuple], learned: bool) -> list[Callable[[Scope], Iterable[Piece]]]:
    """Closures that yield the pieces of each node, neighbouring constants joined."""
    parts: list[Callable] = []
    for kind, *node in nodes:
        match kind:
            case "text":
                new = [Constant([(node[0], learned)])]
            case "value":
                new = [_written(expression(node[0]), learned)]
            case "generation":
                new = _parts(node[0], True)
            case "for":
                new = [_loop(*node, learned)]
            case "if":
                new = _choice([(expression(test), _parts(body, learned)) for test, body in node[0]])
        for part in new:
            last = parts[-1].value[-1] if parts and isinstance(parts[-1], Constant) else None
            if last and isinstance(part, Constant) and last[1] == part.value[0][1]:
                parts[-1] = Constant([(last[0] + part.value[0][0], last[1])])
            else:
                parts.append(part)
    return parts


def _written(value: Callable, learned: bool) -> Callable[[Scope], Iterable[Piece]]:
    return folded([value], lambda scope: [("" if (v := value(scope)) is None else str(v), learned)])


def _choice(branches: list[tuple[Callable, list[Callable]]]) -> list[Callable]:
    """The first branch whose test holds; branches that never can are left out."""
    branches = [(test, body) for test, body in branches if not isinstance(test, Constant) or test.value]
    if not branches or isinstance(branches[0][0], Constant):
        return branches[0][1] if branches else []

    def run(scope: Scope) -> Iterator[Piece]:
        for part in next((body for test, body in branches if test(scope)), []):
            yield from part(scope)

    return [run]


def _loop(name: str, source: str, nodes: list[tuple], learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    body = _parts(nodes, learned)

    def run(scope: Scope) -> Iterator[Piece]:
        items = iter(scope[source])
        index, following = 0, next(items, None)
        while following is not None:
            item, following = following, next(items, None)
            index += 1
            own = {**scope, name: item, "loop": {"index": index, "first": index == 1, "last": following is None}}
            for part in body:
                yield from part(own)

    return run


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from a conversation's messages, taken one by one, to the pieces of its formatted text."""
    parts = _parts(parse(template), False)

    def render(messages: Iterable[dict]) -> Iterator[Piece]:
        for part in parts:
            yield from part({"messages": messages})

    return render


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for group in text_groups(batch, "text"):
            yield from group.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema, at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows as record batches that hold one long text at most."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text", ""))
        if len(held) == at_once or chars >= PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _formatted(pieces: Iterable[Piece]) -> Iterator[dict]:
    """A conversation's pieces as parts of bounded length with the spans to learn from."""
    texts, spans, size, part = [], [], 0, 0
    for text, learned in pieces:
        if size >= PART_CHARS:
            yield {"part": part, "text": "".join(texts), "learned": spans}
            texts, spans, size, part = [], [], 0, part + 1
        if learned and text:
            if spans and spans[-1]["end"] == size:
                spans[-1]["end"] += len(text)
            else:
                spans.append({"first": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
    yield {"part": part, "text": "".join(texts), "learned": spans}


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", template: str = TEMPLATE
) -> DataFrame:
    """Every conversation as the text that a model is trained on.

    Returns ``id_col``, ``part``, ``text`` and ``learned``, the spans (first and
    end, in code points of ``text``) that count in the loss. A conversation is one
    row unless its text is very long; then its parts follow one another. The rows
    of a conversation lie together and in order.

    Turns are ordered by ``turn_col``, nulls last, then by role and text; repeated
    rows are turns of their own. Null roles and texts count as empty, null ids as
    one conversation. Other columns are ignored. A task holds a few turns at a
    time, however long a conversation is.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    source = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text"))
    ordered = source.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_last(), "role", "text").drop("turn")
    id_type = source.schema["id"].dataType
    compile_template(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        render = compile_template(template)
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        schema = pa.schema([("id", to_arrow_type(id_type)), ("part", pa.int64()), ("text", pa.string()), ("learned", pa.list_(span))])
        conversations = groupby(_rows(batches), lambda row: row["id"])
        yield from _batches(({"id": key, **part} for key, rows in conversations for part in _formatted(render(rows))), schema)

    made = ordered.mapInArrow(run, f"id {id_type.simpleString()}, part bigint, text string, learned array<struct<first: bigint, end: bigint>>")
    return made.withColumnRenamed("id", id_col)


def _read_back(parts: Iterable[dict]) -> dict:
    """Turns and learned text of one formatted conversation, as counts and digests."""
    turns, learned = hashlib.sha256(), hashlib.sha256()
    n_turns = learned_chars = chars = 0
    rest = ""
    for part in parts:
        text = part["text"]
        chars += len(text)
        for span in part["learned"]:
            own = unescape(text[span["first"] : span["end"]])
            learned_chars += len(own)
            learned.update(own.encode())
        rest, at = rest + text, 0
        while (end := rest.find(END, at)) >= 0:
            role, _, said = rest[rest.index(TURN, at) + len(TURN) : end].partition("\n")
            turns.update(f"{unline(unescape(role))}\n{unescape(said)}\n".encode())
            n_turns, at = n_turns + 1, end + len(END)
        rest = rest[at:]
    return {
        "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": learned_chars,
        "loss_sha256": learned.hexdigest(), "formatted_chars": chars,
    }


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations by the built-in template and read turns and learned text back from the result."""
    formatted = format_conversations(turns)
    id_type = formatted.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        columns = [("conv_id", to_arrow_type(id_type)), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        columns += [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        conversations = groupby(_rows(batches), lambda row: row["conv_id"])
        yield from _batches(({"conv_id": key, **_read_back(parts)} for key, parts in conversations), pa.schema(columns))

    names = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(run, f"conv_id {id_type.simpleString()}, {names}")
