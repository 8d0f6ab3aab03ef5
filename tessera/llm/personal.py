"""Finding personal data by fixed forms and by the words around it.

Fixed forms find e-mail addresses, IP addresses, card numbers and phone numbers.
What they find are the seeds of a bootstrap: the words next to a seed make
patterns such as "call me at _", the same patterns also stand next to values that
no fixed form knows, like a local phone number, and each side vouches for the other.
Patterns and values form a graph that Spark scores in rounds. A pattern's
score for a kind is the share of its different values that are believed to be of
that kind, and a value is believed as far as its patterns together vouch for it.
Values next to patterns with a high score are reported as ``likely_`` finds.

Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tessera.sources.tables import read_table
from tessera.storage import fresh_path

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number starts where no digit stands before it, so a long row of digits is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Where a value without a fixed form may be, and what ends it.
TELLING = re.compile(r"[0-9@]")
BLANK = re.compile(r"\s")
#: What a value must look like to be of a kind at all; each allows more than the fixed form.
LOOSE_FORMS = {
    "email": re.compile(r"[^\s@]+@[^\s@]+"),
    "ip": re.compile(r"[0-9]{1,3}(?:[.,:-][0-9]{1,3}){3}(?::[0-9]+)?|[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}"),
    "card": re.compile(r"[0-9](?:[ ./-]?[0-9]){11,18}"),
    "phone": re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"),
}
EDGES = " \t\r\n.,;:!?\"'()[]{}<>*#$%&|="
LONGEST_VALUE = 64
WORD = re.compile(r"[^\W\d_]+")
#: Characters on each side of a value in which its neighbouring words are looked for.
REACH = 48

#: Different values that a pattern needs, and the share of them that must be of one kind.
LEAST_VALUES = 3
LEAST_SCORE = 0.5
ROUNDS = 3

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))
MENTIONS = ArrayType(
    StructType().add("seed", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("value", StringType())
    .add("kinds", ArrayType(StringType())).add("patterns", ArrayType(StringType())))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans with the fixed form of a kind, by start and then kind."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a value, and the words on both sides of it."""
    before = WORD.findall(text[max(0, start - REACH):start].lower())[-2:]
    after = WORD.findall(text[end:end + REACH].lower())[:1]
    patterns = [" ".join(before) + " _"] if len(before) == 2 else []
    return patterns + [f"{before[-1]} _ {after[0]}"] if before and after else patterns


def _values(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of neighbouring words with a digit or an at sign that no fixed form has taken."""
    taken = sorted((start, end) for _, start, end in taken)
    done = i = 0
    while found := TELLING.search(text, done):
        start = found.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = found.end()
        while True:
            blank = BLANK.search(text, end)
            end = blank.start() if blank else len(text)
            # A number may go on after one blank.
            if text[end:end + 1] != " " or not text[end + 1:end + 3].strip("(")[:1].isdigit():
                break
            end += 1
        done = end
        while start < end and text[end - 1] in EDGES:
            end -= 1
        while start < end and text[start] in EDGES and text[start] != "(":
            start += 1
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if end - start <= LONGEST_VALUE and (i == len(taken) or end <= taken[i][0]):
            yield start, end


def scan_text(text: str) -> tuple[list[tuple[str, int, int]], list[dict]]:
    """The fixed spans of a text, and every mention of a seed or possible value with its patterns."""
    spans = fixed_spans(text)
    mentions = [(kind, start, end, [kind]) for kind, start, end in spans]
    for start, end in _values(text, spans):
        kinds = [kind for kind, form in LOOSE_FORMS.items() if form.fullmatch(text, start, end)]
        if kinds:
            mentions.append((None, start, end, kinds))
    return spans, [
        {"seed": seed, "start": start, "end": end, "value": text[start:end].lower(), "kinds": kinds, "patterns": _patterns(text, start, end)}
        for seed, start, end, kinds in mentions]


@F.pandas_udf(StructType().add("spans", SPANS).add("mentions", MENTIONS))
def _scan(texts: pd.Series) -> pd.DataFrame:
    scans = [scan_text(text or "") for text in texts]
    return pd.DataFrame({"spans": [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans, _ in scans],
                         "mentions": [mentions for _, mentions in scans]})


def score_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(pattern, kind, score)`` of all patterns that have enough different values.

    ``mentions`` has ``seed``, ``value``, ``kinds`` and ``patterns``. Values count once per
    pattern, so copied texts carry no weight, and every sum is formed in part before it is shuffled.
    """
    edges = mentions.select("seed", "value", "kinds", F.explode("patterns").alias("pattern"))
    edges = edges.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.first("kinds").alias("kinds"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_VALUES)
    path = fresh_path(mentions.sparkSession, "patterns")
    edges.join(sizes, "pattern").select("pattern", "n", "value", "seed", F.explode("kinds").alias("kind")).write.parquet(path)
    edges = mentions.sparkSession.read.parquet(path)
    believed = edges.withColumn("belief", F.when(F.col("seed") == F.col("kind"), 1.0).otherwise(0.0))
    for step in range(rounds):
        scores = believed.groupBy("pattern", "kind").agg((F.sum("belief") / (F.first("n") + 1)).alias("score")).where("score > 0")
        if step + 1 < rounds:
            doubt = edges.where("seed is null").join(scores, ["pattern", "kind"]).groupBy("value", "kind").agg(
                F.sum(F.log(1 - F.col("score"))).alias("doubt"))
            seeds = F.when(F.col("seed") == F.col("kind"), 1.0)
            believed = edges.join(doubt, ["value", "kind"], "left").withColumn(
                "belief", F.coalesce(seeds, 1 - F.exp("doubt"), F.lit(0.0)))
    return scores.select("pattern", "kind", F.round("score", 9).alias("score"))


def find_personal_data(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """One row ``(doc_id, spans)`` per row of ``docs``; a span is ``(kind, start, end)``.

    Spans come by start, at the same start in the order of KINDS. Those found by their
    context alone have a kind with ``likely_`` in front and never overlap others.
    A null or empty text has none. Rows with equal ids are kept apart, other
    columns are ignored, and an empty table gives an empty result. The texts are
    read once; what the scan finds is stored for the rounds.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "personal")
    docs.select("doc_id", _scan(F.col(text)).alias("scan")).select(
        "doc_id", "scan.*", F.monotonically_increasing_id().alias("row")).write.parquet(path)
    scans = spark.read.parquet(path)
    mentions = scans.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    scores = score_patterns(mentions, rounds).where(F.col("score") >= LEAST_SCORE)
    open_values = mentions.where("seed is null").select(
        "row", "start", "end", F.explode("kinds").alias("kind"), "patterns").withColumn("pattern", F.explode("patterns"))
    best = open_values.join(scores, ["pattern", "kind"]).groupBy("row", "start", "end").agg(
        F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    likely = best.groupBy("row").agg(F.collect_list(
        F.struct(F.concat(F.lit("likely_"), "kind").alias("kind"), "start", "end")).alias("likely"))
    spans = F.when(F.col("likely").isNull(), F.col("spans")).otherwise(
        F.array_sort(F.concat("spans", "likely"), lambda a, b: a["start"] - b["start"]))
    return scans.select("doc_id", "row", "spans").join(likely, "row", "left").select("doc_id", spans.alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the fixed forms, and the spans of every find."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: ~s["kind"].startswith("likely_"))
    counts = [F.size(_of_kind("spans", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
