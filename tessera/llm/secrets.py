"""Finding credentials in source code, configuration and prose.

Two searches run over every text. Fixed patterns find assignments to a few
telling names, access keys and long hexadecimal strings. An assignment-aware
lexer then reads ``name = literal`` pairs in the syntaxes that configuration and
source files share (``=``, ``:``, ``:=``, ``=>``, quoted or bare names, subscripts,
typed declarations), follows constants that a later assignment refers to, and scores each literal by the name
it ends up under. That finds ``db_credentials: "..."`` or ``password = DEFAULT``,
which no single pattern does.

Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tessera.sources.tables import read_table

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

ASSIGN = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ("assign", "access", "hex")

SEPARATOR = re.compile(r":=|=>|(?<![=!<>:])[:=](?![=:/])")
NAME = re.compile(r"[\w.$-]+")
TERM = re.compile(r"""[ \t]*+(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([\w.$/+-]+))""")
PLUS = re.compile(r"[ \t]*\+[ \t]*(?=[\"'\w$])")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: What stands between ``name:`` and ``=`` in a typed declaration, text in brackets left out.
TYPE = re.compile(r"""[ \t]*+(?:&[ \t]*+(?:'\w++[ \t]++)?(?:mut[ \t]++)?)?["']?[\w.:]*+["']?\??(?:[ \t]*+\|[ \t]*+["']?[\w.:]++["']?)*+[ \t]*+""")
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|changeme|example|placeholder|none|null|true|false|undefined|your.*|\$.*|<.*>)$")

# How strongly one part of a name says that its value is a credential.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4, "signing": 0.4,
    "encryption": 0.4, "key": 0.4, "pass": 0.7,
}
LEAST_SCORE = 0.6
LEAST_LENGTH = 8
#: Longer values are held as their two ends and the distinct characters between them, which is all that their score depends on.
LONG_VALUE = 4096
VALUE_ENDS = 64


def name_score(name: str) -> float:
    """How sensitive a target name is, 0 to 1: the weights of its parts added up."""
    return min(1.0, sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in NAME_PART.findall(name)))


def literal_score(value: str) -> float:
    """How much a literal looks like a credential: varied characters, no blanks, no placeholder."""
    if len(value) < LEAST_LENGTH or PLACEHOLDER.match(value) or any(c.isspace() for c in value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return min(1.0, 0.4 + 0.2 * kinds) if len(set(value)) >= 5 else 0.0


def _before_blanks(text: str, end: int) -> int:
    while end and text[end - 1] in " \t":
        end -= 1
    return end


def _target(text: str, at: int) -> str:
    """The name that ends before position ``at``, or an empty string.

    Blanks, a quote and the mark of an optional field aside, it is a word. Of a
    subscript it is the quoted key, or else the word before the brackets.
    """
    end = _before_blanks(text, at)
    if end and text[end - 1] == "?":
        end -= 1
    if end and text[end - 1] == "]":
        end = _before_blanks(text, end - 1)
        if end and text[end - 1] in "\"'`":
            start = text.rfind(text[end - 1], 0, end - 1) + 1
            bracket = _before_blanks(text, start - 1) if start else 0
            return text[start:end - 1] if bracket and text[bracket - 1] == "[" and "\n" not in text[start:end] else ""
        while end and (text[end - 1].isalnum() or text[end - 1] == "_"):
            end -= 1
        if not end or text[end - 1] != "[":
            return ""
        end -= 1
    elif end and text[end - 1] in "\"'":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.$-"):
        start -= 1
    return text[start:end]


def _is_type(part: str) -> bool:
    """Whether ``part`` can be a type annotation, such as ``str | None``, ``Map<string, string>`` or ``&'static str``."""
    depth, outside = 0, []
    for c in part:
        depth -= c in ")]>"
        if not depth and c not in "()[]<>":
            outside.append(c)
        depth += c in "([<"
    return not depth and TYPE.fullmatch("".join(outside)) is not None


def _bounded(value: str) -> str:
    if len(value) <= LONG_VALUE:
        return value
    return value[:VALUE_ENDS] + "".join(dict.fromkeys(value[VALUE_ENDS:-VALUE_ENDS])) + value[-VALUE_ENDS:]


def new_spans(origin: list, seen: set[int]) -> list[tuple[int, int]]:
    """The spans that a value's ``origin`` leads to, without those of lists in ``seen``, to which it adds its own."""
    found, open_lists = [], [origin]
    while open_lists:
        part = open_lists.pop()
        if isinstance(part, tuple):
            found.append(part)
        elif id(part) not in seen:
            seen.add(id(part))
            open_lists += part
    return found


def named_literals(text: str) -> list[tuple[str, str, list]]:
    """``(name, value, origin)`` of every assignment, references to earlier constants resolved.

    A value may be several literals or constants joined by ``+``, all on one line. Its
    origin lists the span of each literal, and for each constant that one's own origin,
    so constants made of constants take no more room than the text they stand in.
    """
    constants: dict[str, tuple[str, list]] = {}
    found, before = [], None
    for separator in SEPARATOR.finditer(text):
        name = _target(text, separator.start())
        if separator[0] == "=" and before and before[0] == ":" and _is_type(text[before.end():separator.start()]):
            # "note: password = ..." looks like a typed declaration too, so the more telling name counts.
            declared = _target(text, before.start())
            if declared and name_score(declared) >= name_score(name):
                name = declared
        before = separator
        if not name or name[0].isdigit():
            continue
        at, parts, origin = separator.end(), [], []
        while term := TERM.match(text, at):
            kind = term.lastindex
            if kind == 3 and term[3] in constants:
                part, where = constants[term[3]]
            else:
                part, where = _bounded(term[kind]), term.span(kind)
            parts.append(part)
            origin.append(where)
            plus = PLUS.match(text, term.end())
            if not plus:
                break
            at = plus.end()
        if origin:
            value = _bounded("".join(parts))
            constants[name] = (value, origin)
            found.append((name, value, origin))
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text by start, then kind: the fixed patterns', then ``named`` ones outside those."""
    if not text:
        return []
    lower, spans = text.lower(), []
    if any(word in lower for word in ASSIGN_WORDS):
        spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_LENGTH]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    literals = [origin for name, value, origin in named_literals(text) if name_score(name) * literal_score(value) >= LEAST_SCORE]
    if literals:
        known, seen = bytearray(len(text)), set()
        for _, start, end in spans:
            known[start:end] = b"\1" * (end - start)
        named = {span for origin in literals for span in new_spans(origin, seen)}
        spans += [("named", start, end) for start, end in named if end > start and 1 not in known[start:end]]
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, "named"))}
    return sorted(set(spans), key=lambda s: (s[1], order[s[0]], s[2]))


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)] for t in texts])


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """``df`` with an array of ``(kind, start, end)`` spans per row.

    A null or empty text has an empty array. Repeated rows each get their own
    result, an empty table stays empty, and a column already named ``output`` is
    replaced. Rows are handled alone, so nothing is shuffled.
    """
    return df.withColumn(output, _spans(F.col(text)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts and a digest of the pattern matches, and the spans of every find."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "named")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in BASE_KINDS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{k}") for k, others in zip(BASE_KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
