"""Secrets in text: known key shapes, and literals assigned to names that sound secret.

Three patterns find keyword assignments, cloud access keys and long hexadecimal
runs. Besides, a lexer reads source, configuration and markup syntax into pairs of a name and
a literal, constants are followed to the names they are assigned to, before or after, and each
literal is scored by the most sensitive name it reaches and by its own look.
That finds ``db_pwd = "..."`` or a constant ``K = "..."`` later used as ``clientSecret: K``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.llm.arrow_tasks import map_slices

#: Kinds of spans, in the order used where two begin together.
KINDS = ("assign", "access", "hex", "literal")
REDACTED = "[secret]"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: What the lexer stops at, left to right. An escaped character is passed over, so that no quote is tried twice.
_EVENT = re.compile(
    r"""\\.
    |(?P<string>\"\"\"(?P<long>.*?)\"\"\"|\'\'\'(?P<other>.*?)\'\'\'|"(?:[^"\\\n]|\\[^\n])*+"|(?:(?<!\w)|(?<=\b[bruf]))'(?:[^'\\\n]|\\[^\n])*+'|`[^`\n]*+`)
    |<(?P<tag>[A-Za-z_][\w:.-]*+)(?:\s[^<>]*+)?+>(?P<inner>[^<>]++)</
    |(?P<operator>(?<![=!<>:~])(?::=|=>|=(?![=~])|:(?![:=]|//)))
    |(?P<open>[(\[{])|(?P<close>[)\]}])|(?P<end>[,;]|\n(?:[ \t\r]*+\n)*+)""",
    re.ASCII | re.IGNORECASE | re.VERBOSE | re.DOTALL,
)
_ASSIGNS = re.compile(r"[:=]|</|(?:set|with|use)[_A-Z]\w*\(")
_NAME = re.compile(r"[A-Za-z_$][\w$.-]*+", re.ASCII)
_TYPE = re.compile(r"n?(?:var)?char2?|string|str|text|bytes?|none|null|undefined|any|final", re.IGNORECASE)
_SETTER = re.compile(r"(?:.*\.)?(?:set|with|use)(?:_|(?=[A-Z]))", re.DOTALL)
#: A value without quotes. The next pair of a query string is not part of it.
_BARE = re.compile(r"""[ \t]*+((?:[^\s"'`,;(){}\[\]<>=&]|=(?=[=\s]|\Z)|&(?!\w++=))++)""", re.ASCII)
_KEY_AHEAD = re.compile(r"[ \t]*+\]?[ \t]*+(?::(?!:)|=(?!=))")
_JOINT = re.compile(r"[\s+.\\&]*+(?:[bruf]{1,2})?", re.IGNORECASE)
_TEMPLATE = re.compile(r"\$\{|\{\{|%\(|\A<[^>]*>\Z|\Ahttps?:", re.IGNORECASE)
#: A value that only says what belongs there.
_PLACEHOLDER = re.compile(
    r"(?:an?|api|change|changeme|dummy|enter|example|here|insert|key|me|my|passwd|password|placeholder|sample|secret|some|test|the|token|"
    r"value|your|x{3,}|\d{1,4}|[\W_])++",
    re.IGNORECASE,
)
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

#: How strongly a word in a name speaks for a secret value.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 1.0, "credentials": 1.0,
    "apikey": 1.0, "token": 0.8, "auth": 0.6, "bearer": 0.8, "signature": 0.5, "salt": 0.5, "key": 0.4, "pass": 0.8,
    "private": 0.5, "access": 0.4, "api": 0.4, "encryption": 0.5, "client": 0.1, "session": 0.3, "cookie": 0.4,
}
#: Words in a name that make a literal of several words a text about the secret.
DESCRIBING = frozenset("description error help hint info label message msg placeholder prompt text title tooltip warning".split())


class Span(NamedTuple):
    """Half-open range of code points."""

    start: int
    end: int
    kind: str


def known_shapes(text: str) -> list[Span]:
    """Spans of the three fixed patterns, leftmost and without overlap within each kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [Span(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return spans + [Span(*m.span(), "hex") for m in _HEX.finditer(text)]


def name_weight(name: str) -> float:
    """Sensitivity of a name: the sum of its words' weights, at most 1."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in set(_PART.findall(name))))


def literal_weight(value: str) -> float:
    """How much a literal looks like a secret: long, mixed and irregular, and not a placeholder."""
    if len(value) < 8 or _TEMPLATE.search(value) or _PLACEHOLDER.fullmatch(value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value) or any(not c.isalnum() for c in value.strip("._-"))
    return min(1.0, entropy / 3) * (1.0 if mixed else 0.5)


class _Pairs:
    """Names of a text with the literals and the other names assigned to them."""

    def __init__(self) -> None:
        #: Each literal as the spans of its joined pieces, with its names.
        self.literals: list[tuple[list[tuple[int, int]], list[str]]] = []
        #: Values without quotes: a constant's name or a literal, which only the whole text tells.
        self.bare: list[tuple[tuple[int, int], list[str]]] = []

    def string(self, text: str, span: tuple[int, int], quote: int, names: list[str]) -> None:
        """Add a quoted literal, to the one before it if only joints stand between them."""
        if self.literals and self.literals[-1][1] is names:
            before = self.literals[-1][0]
            joint = _JOINT.match(text, before[-1][1] + quote, span[0] - quote)
            if joint and joint.end() == span[0] - quote:
                before.append(span)
                return
        self.literals.append(([span], names))


def _targets(text: str, start: int, end: int, left: list[str]) -> list[str]:
    """Names that an operator at ``end`` assigns to: the nearest, and the one before it if that is a type; else ``left``."""
    names = _NAME.findall(text, start, end)
    if not names:
        return left
    return names[-2:] if _TYPE.fullmatch(names[-1]) else names[-1:]


def read_pairs(text: str) -> _Pairs:
    """Read source, configuration or markup syntax once, left to right.

    Literals in brackets belong to the name that the bracket is assigned to, so lists, joined pieces and
    the default of a lookup are found. A comma or a line end closes an assignment, an empty line all brackets.
    """
    pairs = _Pairs()
    names: list[str] = []  # what values are assigned to now
    left: list[str] = []  # a quoted key, or what stands before closed brackets
    outer: list[tuple[list[str], list[str], list[str]]] = []  # both as they were before each open bracket, and names in it
    at, declared = 0, False
    while event := _EVENT.search(text, at):
        start, before, at = event.start(), at, event.end()
        kind = event.lastgroup
        if event["string"]:
            quote = 3 if event["long"] is not None or event["other"] is not None else 1
            span = (start + quote, at - quote)
            left = [text[slice(*span)]] if _KEY_AHEAD.match(text, at) else []
            if not left and names:
                pairs.string(text, span, quote, names)
            continue
        if kind == "operator":
            found = _targets(text, before, start, left)
            if declared and event["operator"] != ":":  # what followed the colon was a type
                found = names + found
                if pairs.bare and pairs.bare[-1][1] is names:
                    pairs.bare.pop()
            names, declared = found, event["operator"] == ":"
            value = _BARE.match(text, at)
            if value:
                at = value.end()
                if names and not text.startswith("(", at):
                    pairs.bare.append((value.span(1), names))
        elif kind == "open":
            called = _NAME.findall(text, before, start)[-1:] if event["open"] == "(" else []
            inner = names
            if called and _SETTER.match(called[0]):
                inner = called
            elif event["open"] == "{" and text[before:start].strip():
                inner = []
            outer.append((names, _targets(text, before, start, left), inner))
            names = inner
        elif kind == "close":
            names, before_bracket, _ = outer.pop() if outer else ([], [], [])
            left = left or before_bracket
            continue
        elif kind == "end":
            if event["end"].count("\n") > 1:
                outer.clear()
            # Within brackets the values go on.
            names, declared = outer[-1][2] if outer else [], False
        elif event["tag"]:
            pairs.literals.append(([event.span("inner")], [event["tag"]]))
        left = []
    return pairs


def _reached_weights(names: set[str], users: dict[str, set[str]], weight: dict[str, float]) -> dict[str, float]:
    """Largest weight of each name and of all names that it is assigned to, directly or through others."""
    constants: dict[str, list[str]] = {}
    for constant, by in users.items():
        for name in by:
            constants.setdefault(name, []).append(constant)
    best: dict[str, float] = {}
    for name in sorted(names, key=weight.__getitem__, reverse=True):
        todo = [name]
        while todo:
            if (reached := todo.pop()) not in best:
                best[reached] = weight[name]
                todo += constants.get(reached, [])
    return best


def assigned_literals(text: str, threshold: float = 0.7) -> list[Span]:
    """Literals whose sensitivity, through any name they are assigned to, reaches ``threshold``."""
    pairs = read_pairs(text)
    names = {n for _, by in (*pairs.literals, *pairs.bare) for n in by}
    users: dict[str, set[str]] = {}
    literals = list(pairs.literals)
    for span, by in pairs.bare:
        value = text[slice(*span)]
        if value in names:
            users.setdefault(value, set()).update(by)
        else:
            literals.append(([span], by))
    weight = {n: name_weight(n) for n in names}
    # Several words are a secret only under a name that surely holds one.
    sure = {n: w if w == 1 and not any(p.lower() in DESCRIBING for p in _PART.findall(n)) else 0.0 for n, w in weight.items()}
    one_word, several = _reached_weights(names, users, weight), _reached_weights(names, users, sure)
    spans = set()
    for pieces, by in literals:
        value = "".join(text[slice(*p)] for p in pieces)
        reached = max((several if " " in value.strip() else one_word)[n] for n in by)
        if reached >= threshold and reached * literal_weight(value.strip()) >= threshold:
            spans.update(Span(*p, "literal") for p in pieces if p[0] < p[1])
    return sorted(spans)


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text, by start and kind; literals inside a known shape are not repeated."""
    if not text:
        return []
    spans = known_shapes(text)
    if _ASSIGNS.search(text):
        # The known shape that reaches farthest among those that begin no later.
        starts = sorted((s.start, s.end) for s in spans)
        reach = list(accumulate((end for _, end in starts), max))
        for s in assigned_literals(text):
            inside = bisect_right(starts, (s.start, len(text)))
            if not inside or reach[inside - 1] < s.end:
                spans.append(s)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``secrets``, an array of (start, end, kind), for every row of ``docs``.

    NULL and empty texts have an empty array. Repeated rows are kept, each with its own array. Other columns are not read.
    """
    found = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[s._asdict() for s in find_secrets(text.as_py())] for text in batch.column("text")]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, found)], ["id", "secrets"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, secrets array<struct<start:bigint,end:bigint,kind:string>>"
    return map_slices(source, step, schema).withColumnRenamed("id", id_col)


def redacted(text: str | None) -> str | None:
    """The text with every secret replaced by ``REDACTED``; overlapping spans become one."""
    parts, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            parts += [text[at : span.start], REDACTED]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with secrets replaced in ``text_col``; every row and column stays."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        place = batch.schema.get_field_index(text_col)
        texts = pa.array([redacted(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
        return batch.set_column(place, batch.schema.field(place), texts)

    return map_slices(docs, step, docs.schema, text_col)
