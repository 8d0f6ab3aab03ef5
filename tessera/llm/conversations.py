"""Repairing the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns may be kept, given another role, deleted or
inserted; blank and repeated turns must go, and a kept turn that breaks off
mid-sentence costs extra. The cheapest edits are a shortest path through four
states, and one conversation may be longer than a task should hold. So it is cut
into pieces of bounded length that are solved at the same time:

1. Every piece computes its costs backwards from a guessed cost vector at its end.
2. Fix-up passes rerun each piece from the vector that its successor arrived at.
   A rerun stops at the turn where old and new vector differ only by a constant,
   since everything before it then stays as it was. Passes end when no piece's
   end vector changes, usually after two or three.
3. Each piece lists where it leads from every state, the pieces' lists are chained
   from first to last, and with its true first state each piece traces its edits.

Turns are ordered by number (null first), then role and text. Null roles and
texts count as empty ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tessera.storage import ensure_checkpoint_dir, fresh_path

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
#: The role that an inserted or renamed turn takes in each state, and the state after it.
MISSING = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
#: What the end of a conversation still costs from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)
GUESS = (0, 0, 0, 0)

# A turn's sign is a letter for its role's initial and its first fault, as the row and column of this table.
INITIALS = ("s", "u", "a", "")
FAULTS = ("", "truncated", "duplicate", "blank")
SIGNS = "abcdefghijklmnop"
MUST_GO = "[cdghklop]"

#: Turns in one piece at most.
PIECE_TURNS = 4096

EVENTS = ArrayType(StructType().add("at", IntegerType()).add("edit", StringType()).add("role", StringType()))
VECTOR = ArrayType(IntegerType())


def _turn(sign: str) -> tuple[str, int, bool]:
    """Initial, extra cost of staying and whether the turn must go."""
    initial, fault = divmod(SIGNS.index(sign), len(FAULTS))
    return INITIALS[initial], TRUNCATED if fault == 1 else 0, fault > 1


def _options(state: int, sign: str, after: tuple[int, ...]) -> list[tuple[int, str, str | None, int]]:
    """``(cost to the end, edit, new role, next state)`` of each way to deal with a turn itself."""
    initial, extra, must_go = _turn(sign)
    options = [(DELETE + after[state], "D", None, state)]
    if not must_go:
        kept = FOLLOWS[initial][state] if initial else None
        if kept is not None:
            options.append((extra + after[kept], "K", None, kept))
        role, renamed = MISSING[state]
        options.append((REROLE + extra + after[renamed], "R", role, renamed))
    return options


@lru_cache(maxsize=None)
def costs_before(sign: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before a turn, less the smallest; there are few different vectors."""
    costs = [min(_options(state, sign, after))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[MISSING[state][1]]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def least_edits(state: int, sign: str, after: tuple[int, ...]) -> tuple[tuple[tuple[str, str | None], ...], int, int]:
    """Cheapest edits up to and including a turn, the state after it and their cost; ties to the smallest letter."""
    def best(state: int, inserts: int) -> tuple[int, str, tuple, int]:
        ways = [(cost, edit, ((edit, role),), end) for cost, edit, role, end in _options(state, sign, after)]
        if inserts:
            role, filled = MISSING[state]
            cost, letters, edits, end = best(filled, inserts - 1)
            ways.append((INSERT + cost, "I" + letters, (("I", role), *edits), end))
        return min(ways, key=lambda way: way[:2])

    cost, _, edits, end = best(state, 3)
    return edits, end, cost - after[end]


def vectors_of(signs: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The cost vector after each turn of a piece, with the one before its first turn in front."""
    vectors = [after]
    for sign in reversed(signs):
        vectors.append(costs_before(sign, vectors[-1]))
    return vectors[::-1]


def rerun(signs: str, old: tuple[int, ...], new: tuple[int, ...], result: tuple[int, ...]) -> tuple[int, ...]:
    """The first vector of a piece from a new end vector, given the ``result`` of an old one."""
    for sign in reversed(signs):
        if old == new:
            return result
        old, new = costs_before(sign, old), costs_before(sign, new)
    return new


def trace(signs: str, after: tuple[int, ...], state: int, last: bool) -> tuple[list[tuple[int, str, str | None]], int, int]:
    """``(turn, edit, role)`` of a piece's edits from its true first state, its last state and the cost."""
    events, total = [], 0
    for at, (sign, vector) in enumerate(zip(signs, vectors_of(signs, after)[1:])):
        edits, state, cost = least_edits(state, sign, vector)
        events += [(at, edit, role) for edit, role in edits]
        total += cost
    while last and AT_END[state]:
        role, state = MISSING[state]
        events.append((len(signs), "I", role))
        total += INSERT
    return events, state, total


def _tuple(vector: Iterable[int]) -> tuple[int, ...]:
    return tuple(map(int, vector))


@F.pandas_udf(VECTOR)
def _first_vectors(signs: pd.Series, old: pd.Series, new: pd.Series, result: pd.Series) -> pd.Series:
    out = []
    for s, a, b, r in zip(signs, old, new, result):
        out.append(list(vectors_of(s, _tuple(b))[0] if r is None else rerun(s, _tuple(a), _tuple(b), _tuple(r))))
    return pd.Series(out)


@F.pandas_udf(VECTOR)
def _exits(signs: pd.Series, after: pd.Series) -> pd.Series:
    out = []
    for s, vector in zip(signs, after):
        states = list(range(4))
        for sign, costs in zip(s, vectors_of(s, _tuple(vector))[1:]):
            states = [least_edits(state, sign, costs)[1] for state in states]
        out.append(states)
    return pd.Series(out)


@F.pandas_udf(StructType().add("events", EVENTS).add("cost", IntegerType()))
def _traces(signs: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    traces = [trace(s, _tuple(v), int(q), end) for s, v, q, end in zip(signs, after, state, last)]
    events = [[{"at": at, "edit": edit, "role": role} for at, edit, role in t[0]] for t in traces]
    return pd.DataFrame({"events": events, "cost": [t[2] for t in traces]})


def lay_out(turns: DataFrame) -> DataFrame:
    """Stores the turns in order and numbers them: ``(conv_id, turn, role, text, same, kind, pos)``.

    The order is a range-partitioned sort, so a long conversation lies in several
    partitions. ``same`` is equal for turns with equal role and text in a
    conversation, ``kind`` the place of the turn's sign if it repeats no other.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    ends = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(ends == "", 3).when(~ends.isin(".", "!", "?"), 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    row = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.withColumns({"same": F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text")))),
                             "kind": row * len(FAULTS) + fault})
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    path = fresh_path(turns.sparkSession, "turns")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("pos", F.monotonically_increasing_id()).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def turn_signs(turns: DataFrame) -> DataFrame:
    """The sign of every laid-out turn: ``(conv_id, pos, sign)``.

    A repeated turn is one that equals a turn at an earlier position. The earliest
    positions are counted per key, so a turn repeated very often is never gathered in one task.
    """
    repeats = turns.groupBy("same").agg(F.min("pos").alias("first_pos"), F.count("*").alias("n")).where("n > 1")
    rows = turns.select("conv_id", "pos", "same", "kind").join(repeats.select("same", "first_pos"), "same", "left")
    fault = F.col("kind") % len(FAULTS)
    repeated = (F.col("pos") > F.col("first_pos")) & (fault != 3)
    kind = F.when(repeated, F.col("kind") - fault + 2).otherwise(F.col("kind"))
    return rows.select("conv_id", "pos", F.substring(F.lit(SIGNS), kind + 1, F.lit(1)).alias("sign"))


def _cut(signs: DataFrame, piece_turns: int) -> DataFrame:
    """Pieces ``(conv_id, first, signs)`` of neighbouring turns, at most ``piece_turns`` long."""
    pieces = signs.groupBy("conv_id", F.expr(f"pos div {piece_turns}").alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "sign"))).alias("turns"))
    signs = F.array_join(F.transform("turns", lambda t: t["sign"]), "")
    return pieces.select("conv_id", F.col("turns")[0]["pos"].alias("first"), signs.alias("signs"))


def _vector(values: tuple[int, ...]):
    return F.array(*map(F.lit, values))


def _settle(pieces: DataFrame) -> DataFrame:
    """Adds ``after``, the true cost vector at the end of each piece, by fix-up passes.

    Pieces whose turns must all go pass any vector on, so they are stepped over.
    Only the pieces of conversations with several of them are rerun.
    """
    later = Window.partitionBy("conv_id").orderBy(F.desc("first")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("last", F.count("first").over(later) == 0)
    pieces = pieces.withColumn("alone", F.count("*").over(Window.partitionBy("conv_id")) == 1).checkpoint()
    alone = pieces.where("alone").withColumn("after", _vector(AT_END))
    rest = pieces.where("not alone").withColumns(
        {"old": _vector(GUESS), "after": _vector(GUESS), "before": F.lit(None).cast(VECTOR)})
    stays = F.regexp_replace("signs", MUST_GO, "") != ""
    while True:
        rest = rest.withColumn("before", _first_vectors("signs", "old", "after", "before"))
        reached = F.last(F.when(stays, F.col("before")), ignorenulls=True).over(later)
        rest = rest.withColumns({"old": F.col("after"), "after": F.coalesce(reached, _vector(AT_END))}).checkpoint()
        if rest.where("old != after").isEmpty():
            return alone.unionByName(rest.drop("old", "before"))


def _enter(pieces: DataFrame) -> DataFrame:
    """Adds ``state``, the state in which each piece starts, by chaining the pieces' exits in order."""
    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, state = object(), START
        for batch in batches:
            states = []
            for conv, exits in zip(batch["key"], batch["exits"]):
                state = state if conv == known else START
                known = conv
                states.append(state)
                state = exits[state]
            yield batch.drop(columns="exits").assign(state=states)

    alone = pieces.where("alone").withColumn("state", F.lit(START))
    rest = pieces.where("not alone").withColumn("exits", _exits("signs", "after"))
    # Python turns whole numbers with nulls among them into fractions, so the ids travel as text.
    rest = rest.withColumn("key", F.to_json(F.struct("conv_id"))).repartition("key").sortWithinPartitions("key", "first")
    states = rest.select("key", "first", "exits").mapInPandas(chain, "key string, first long, state int")
    return alone.unionByName(pieces.where("not alone").join(states.select("first", "state"), "first"))


def trace_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The cheapest edits of laid-out turns, piece by piece: ``(conv_id, first, signs, events, cost)``.

    An event is the turn's number in the piece, the edit (``K``eep, ``R``erole,
    ``D``elete, ``I``nsert before the turn) and the new role, if any.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    pieces = _enter(_settle(_cut(turn_signs(turns), piece_turns))).repartition("first")
    traced = pieces.withColumn("trace", _traces("signs", "after", "state", "last"))
    return traced.select("conv_id", "first", "signs", "trace.events", "trace.cost").checkpoint()


def repaired_turns(turns: DataFrame, traces: DataFrame) -> DataFrame:
    """All turns left after repair, inserted ones included: ``(conv_id, pos, step, edit, turn, role, text)``.

    ``pos`` and ``step`` give their order; an inserted turn has no number and an empty text.
    """
    events = traces.select("conv_id", "first", F.posexplode("events").alias("step", "e")).where("e.edit != 'D'")
    events = events.select("conv_id", (F.col("first") + F.col("e.at")).alias("pos"), "step", "e.edit", F.col("e.role").alias("new_role"))
    old = turns.select("pos", "turn", "role", "text")
    kept = events.where("edit != 'I'").join(old, "pos").select(
        "conv_id", "pos", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), "text")
    new = events.where("edit = 'I'").select(
        "conv_id", "pos", "step", "edit", F.lit(None).cast("long").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.unionByName(new)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repaired conversations of ``(conv_id, turn, role, text)`` rows; see ``repaired_turns`` for the columns.

    Other columns are ignored, an empty table gives an empty result, and turns
    without a conversation id form one conversation.
    """
    turns = lay_out(turns)
    return repaired_turns(turns, trace_conversations(turns, piece_turns))


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, fed turn by turn so that no conversation is held whole."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, sha = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch["key"], batch["line"]):
                if key == known:
                    sha.update(b"\n")
                else:
                    if known is not None:
                        done.append((known, sha.hexdigest()))
                    known, sha = key, hashlib.sha256()
                sha.update(line.encode())
            yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
        if known is not None:
            yield pd.DataFrame([(known, sha.hexdigest())], columns=["key", "repaired_sha256"])

    lines = repaired.select(F.to_json(F.struct("conv_id")).alias("key"), "pos", "step", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("key").sortWithinPartitions("key", "pos", "step")
    return lines.select("key", "line").mapInPandas(digest, "key string, repaired_sha256 string")


def _count(letters: str):
    return F.length("signs") - F.length(F.regexp_replace("signs", f"[{letters}]", ""))


def audit_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair, one row per ``conv_id``.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the turns whose first fault it is, ``illegal``
    the neighbours whose roles can't follow one another. ``audit`` has one letter
    per edit, ``cost`` is their cost, and ``repaired_sha256`` identifies the result.
    """
    turns = lay_out(turns)
    traces = trace_conversations(turns, piece_turns)
    numbers = turns.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1).alias("one"))
    gaps = numbers.groupBy(F.to_json(F.struct("conv_id")).alias("key")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))

    # Letters by role: a-d system, e-h user, i-l assistant, m-p other. Legal neighbours are su, ua and au.
    before = F.lag(F.substring("signs", -1, 1), 1, "").over(Window.partitionBy("conv_id").orderBy("first"))
    roles = F.translate(F.concat(before, "signs"), SIGNS, "ssssuuuuaaaaoooo")
    legal = F.length(roles) - F.length(F.regexp_replace(roles, "(?<=s)u|(?<=u)a|(?<=a)u", ""))
    pieces = traces.withColumn("illegal", F.length(roles) - 1 - legal)
    letters = F.array_join(F.transform("events", lambda e: e["edit"]), "")
    audits = pieces.groupBy("conv_id").agg(
        F.sum(_count("dhlp")).alias("blank"), F.sum(_count("cgko")).alias("duplicate"), F.sum(_count("bfjn")).alias("truncated"),
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("first", letters.alias("letters")))).alias("parts"))
    key = F.to_json(F.struct("conv_id"))
    empty = F.sha2(F.lit(""), 256)
    return (audits.withColumn("key", key).join(gaps, "key", "left").join(_digests(repaired_turns(turns, traces)), "key", "left")
            .select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
                    *[F.col(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                    F.array_join(F.transform("parts", lambda p: p["letters"]), "").alias("audit"),
                    F.coalesce("repaired_sha256", empty).alias("repaired_sha256")))
