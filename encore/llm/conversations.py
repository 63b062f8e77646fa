"""Repair of conversation structure at the least cost, by a parallel Viterbi search.

A sound conversation is empty, or an optional system turn and then user and assistant turns
in alternation, ended by the assistant.  Turns may be kept, given the other role, deleted, or
inserted without text.  The cheapest edits are a shortest path through four states: nothing
yet, or the last turn is the system's, the user's or the assistant's.

The search needs each turn's costs to the end of its conversation, for every state.  So that
a conversation of any length is shared among tasks, it is cut into chunks.  All chunks start
from a speculative vector of costs at their end.  Fix-up passes then rerun those whose
successor turned out to begin otherwise, until all differ only by constants, which change no
decision.  With these backward costs, each chunk traces the first of the cheapest edit
sequences in alphabetical order, from the state in which the chunk before leaves it.

Definitions for odd input: nulls in role or text count as one space; null turns come first; a
turn number's turns come in the order of role and a digest of the text.  Exact repeats of a
turn count as later duplicates.  An empty table gives an empty result, and further columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.workspace import run_folder

DELETE, INSERT, REROLE, INCOMPLETE = 4, 3, 3, 3
CHUNK_BITS = 12  # a chunk has at most 4096 turns
LOOK_AHEAD = 64

#: States: nothing yet, and the last turn's role.  The inserted or new role in each state, and the state after it.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of closing the conversation in each state.
CLOSING = (0, 2 * INSERT, INSERT, 0)

WHITE = " \t\n\x0b\f\r"


def _kind(initial: Column, must_go: Column, incomplete: Column) -> Column:
    """One number from 0 to 15 for all that the search needs to know of a turn."""
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return (role * 4 + must_go.cast("int") * 2 + incomplete.cast("int")).cast("int")


def _kept(state: int, role: int) -> int | None:
    """The state after keeping a turn of this role, None where it can't stand there."""
    if role == SYSTEM:
        return SYSTEM if state == EMPTY else None
    return role if role and NEXT[state] == role else None


def _choices(kind: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and next state, in the letters' order."""
    role, must_go, incomplete = kind >> 2, kind & 2, INCOMPLETE * (kind & 1)
    out = [("D", DELETE, state)]
    if not must_go:
        if (after := _kept(state, role)) is not None:
            out.append(("K", incomplete, after))
        out.append(("R", REROLE + incomplete, NEXT[state]))
    return out


@lru_cache(maxsize=None)
def _costs_before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end before a turn, from those after it; the least is taken off."""
    row = [min(cost + after[state_after] for _, cost, state_after in _choices(kind, state)) for state in range(4)]
    costs = [min(row[s], INSERT + row[NEXT[s]], 2 * INSERT + row[NEXT[NEXT[s]]]) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def _edit(kind: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first letters of the cheapest edits up to this turn's own, and the state they lead to."""
    best = lambda s: min(cost + after[to] for _, cost, to in _choices(kind, s))
    to_go = lambda s: min(best(s), INSERT + best(NEXT[s]), 2 * INSERT + best(NEXT[NEXT[s]]))
    letters = ""
    while True:
        moves = _choices(kind, state) + [("I", INSERT, None)]
        for letter, cost, to in sorted(moves, key=lambda m: m[0]):
            if letter == "I" and cost + to_go(NEXT[state]) == to_go(state):
                letters, state = letters + "I", NEXT[state]
                break
            if letter != "I" and cost + after[to] == to_go(state):
                return letters + letter, to


def costs_at_start(kinds: bytes, end: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end at a chunk's start, but for a constant, given those at its end."""
    for kind in reversed(kinds):
        end = _costs_before(kind, end)
    return end


def trace(kinds: bytes, end: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits of each turn of a chunk entered in ``state``, and the state in which it is left."""
    after = []
    for kind in reversed(kinds):
        after.append(end)
        end = _costs_before(kind, end)
    edits = []
    for kind, costs in zip(kinds, reversed(after)):
        letters, state = _edit(kind, state, costs)
        edits.append(letters)
    return edits, state


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _start_costs(kinds: pd.Series, end: pd.Series) -> pd.Series:
    """Costs at chunks' starts; null where those at the end are null."""
    return pd.Series([None if e is None else list(costs_at_start(k, tuple(map(int, e)))) for k, e in zip(kinds, end)], dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _exits(kinds: pd.Series, end: pd.Series) -> pd.Series:
    """The state in which a chunk is left, for each state in which it can be entered."""
    return pd.Series([[trace(k, tuple(map(int, e)), s)[1] for s in range(4)] for k, e in zip(kinds, end)])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _entries(exits: pd.Series) -> pd.Series:
    """The states in which a conversation's chunks are entered, from their exits in order."""
    out = []
    for chunks in exits:
        states = [EMPTY]
        for chunk in chunks[:-1]:
            states.append(int(chunk[states[-1]]))
        out.append(states)
    return pd.Series(out)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _edits(kinds: pd.Series, end: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([trace(k, tuple(map(int, e)), s)[0] for k, e, s in zip(kinds, end, state)])


def _readable(turns: DataFrame) -> DataFrame:
    """The four columns used, nulls as one space, with a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def _ordered_turns(turns: DataFrame, folder: str) -> DataFrame:
    """Distinct turns in order, without their texts: place ``at``, copies, blank, duplicate, truncated.

    A range-partitioned sort numbers the turns, so no conversation has to fit into one task.
    """
    spark = turns.sparkSession
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    place = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "digest"]
    (_readable(turns)
        .select("conv_id", "turn", "role", "digest", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("open"))
        .groupBy("conv_id", "turn", "role", "digest", "blank", "open").agg(F.count("*").alias("copies"))
        .repartitionByRange(*place).sortWithinPartitions(*place)
        .withColumn("at", F.monotonically_increasing_id())
        .write.parquet(f"{folder}/ordered"))
    ordered = spark.read.parquet(f"{folder}/ordered")
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    duplicate = F.col("first").isNull() & ~F.col("blank")
    return (ordered.join(first, "at", "left").withColumn("duplicate", duplicate)
            .withColumn("truncated", F.col("open") & ~F.col("blank") & ~duplicate).drop("first", "open"))


def _settled(chunks: DataFrame) -> DataFrame:
    """Chunks with the backward costs at their ends, after as many fix-up passes as it takes."""
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    closing = F.array(*map(F.lit, CLOSING))
    ahead = F.lead(F.substring("kinds", 1, LOOK_AHEAD)).over(in_order)
    # The first guess reads a little of the next chunk, as if the conversation ended there.
    guessed = chunks.withColumn("ahead", F.coalesce(ahead, F.lit(b"")))
    state = guessed.withColumn("end", _start_costs("ahead", closing)).drop("ahead").withColumn("start", _start_costs("kinds", "end")).checkpoint()
    while True:
        actual = state.withColumn("actual", F.coalesce(F.lead("start").over(in_order), closing))
        if actual.where(F.col("actual") != F.col("end")).isEmpty():
            return state.drop("start")
        rerun = _start_costs("kinds", F.when(F.col("actual") != F.col("end"), F.col("actual")))
        state = actual.select("conv_id", "chunk", "kinds", F.col("actual").alias("end"), F.coalesce(rerun, "start").alias("start")).checkpoint()


def find_edits(turns: DataFrame) -> DataFrame:
    """The edits of every distinct turn of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id, at`` (place in order), ``turn, role, digest`` (of the text), ``copies,
    blank, duplicate, truncated`` (faults of the first copy), and ``edits``: D, K or R for the
    turn, after an I for each turn inserted before it.  Further copies are deleted.  The inserts
    that close a conversation follow from its other edits; ``repaired_turns`` and ``reports`` add them.
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "conversations")
    marked = _ordered_turns(turns, folder).withColumn(
        "kind", _kind(F.substring("role", 1, 1), F.col("blank") | F.col("duplicate"), F.col("truncated")))
    fields = ["at", "turn", "role", "digest", "copies", "blank", "duplicate", "truncated", "kind"]
    (marked.groupBy("conv_id", F.shiftright("at", CHUNK_BITS)).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("turns"))
        .select("conv_id", F.col("turns")[0]["at"].alias("chunk"), "turns",
                F.unhex(F.array_join(F.transform("turns", lambda t: F.lpad(F.hex(t["kind"]), 2, "0")), "")).alias("kinds"))
        .write.parquet(f"{folder}/chunks"))
    chunks = spark.read.parquet(f"{folder}/chunks")
    settled = _settled(chunks.select("conv_id", "chunk", "kinds"))
    exits = settled.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", _exits("kinds", "end").alias("exits")))).alias("c"))
    entered = exits.select(F.explode(F.arrays_zip(F.col("c.chunk").alias("chunk"), _entries("c.exits").alias("state"))).alias("e"))
    edits = settled.join(entered.select("e.*"), "chunk").select("chunk", _edits("kinds", "end", "state").alias("edits"))
    each = chunks.drop("kinds").join(edits, "chunk").select("conv_id", F.explode(F.arrays_zip("turns", "edits")).alias("e"))
    return each.select("conv_id", "e.turns.*", "e.edits").drop("kind")


def _stitched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from edits and texts in order: a turn's edits come before its text."""
    out: list[tuple] = []
    conversation, state, wanted = None, EMPTY, None

    def put(name: str, text: str) -> None:
        out.append((conversation[0], name, text))

    def close() -> None:
        for _ in range(CLOSING[state] // INSERT):
            put(ROLE_NAMES[(USER, ASSISTANT)[_ if state == SYSTEM else 1]], "")

    def table() -> pa.RecordBatch:
        columns = list(zip(*out)) or [(), (), ()]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.string(), pa.string()))], ["conv_id", "role", "text"])

    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        columns = [batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "digest", "edits", "text")]
        for conv, turn, role, digest, edits, text in zip(*columns):
            if conversation != (conv,):
                if conversation:
                    close()
                conversation, state, wanted = (conv,), EMPTY, None
            if edits is not None:
                wanted = (turn, role, digest, edits)
            elif wanted and wanted[:3] == (turn, role, digest):
                for letter in wanted[3]:
                    after = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]] if letter == "K" else NEXT[state]
                    put(role if letter == "K" else ROLE_NAMES[after], "" if letter == "I" else text)
                    state = after
                wanted = None
        yield table()
    if conversation:
        close()
        yield table()


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, role, text``.

    A conversation's turns lie in one partition, in order.
    """
    texts = _readable(turns).withColumn("edits", F.lit(None).cast("string"))
    kept = edits.where(F.col("edits") != "D").select("conv_id", "turn", "role", "digest", F.lit(None).cast("string").alias("text"), "edits")
    place = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "digest")]
    together = texts.unionByName(kept).repartition("conv_id").sortWithinPartitions(*place, F.col("edits").asc_nulls_last())
    return together.mapInArrow(_stitched, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for conv, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
            if conversation != (conv,):
                if conversation:
                    done.append((conversation[0], digest.hexdigest()))
                conversation, digest = (conv,), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        kind = batch.schema.field("conv_id").type
        yield _digest_batch(done, kind)
    if conversation:
        yield _digest_batch([(conversation[0], digest.hexdigest())], kind)


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: its faults in ``turns`` and its repair.

    ``gaps`` counts missing turn numbers; ``blank, duplicate, truncated`` count turns by their
    first fault; ``illegal`` counts neighbouring turns whose roles can't follow each other;
    ``cost`` and ``audit`` give the cheapest edits, the alphabetically first ones among equals;
    ``repaired_sha256`` digests the repaired turns as lines ``role:text``.
    """
    edits = find_edits(turns)
    folder = run_folder(turns.sparkSession, "conversation-edits")
    edits.write.parquet(folder)
    edits = turns.sparkSession.read.parquet(folder)
    initial = F.substring("role", 1, 1)
    more = (F.col("copies") - 1).cast("int")
    pieces = edits.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct(
            "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
            F.concat("edits", F.repeat(F.lit("D"), more)).alias("edits")))).alias("t"),
        F.sum(more).alias("repeats"), F.count_if(F.col("truncated")).alias("truncated"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).when(F.col("duplicate"), F.col("copies")).otherwise(more)).alias("duplicate"),
        F.count_if(F.col("truncated") & ~F.col("edits").endswith("D")).alias("open"),
        F.count_if((initial == "s") & F.col("edits").endswith("K")).alias("system"))
    joined = lambda field: F.array_join(F.transform("t", lambda x: x[field]), "")
    sums = ["blank", "duplicate", "truncated", "repeats", "open", "system"]
    whole = pieces.select("conv_id", F.struct("chunk", joined("role").alias("role"), joined("edits").alias("edits")).alias("t"), *sums) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"), *[F.sum(c).alias(c) for c in sums]) \
        .select("conv_id", joined("role").alias("roles"), joined("edits").alias("edits"), *sums)
    kept = F.length(F.replace("edits", F.lit("D"), F.lit(""))) - F.col("system")
    closing = F.when(kept % 2 == 1, "I").when((kept == 0) & (F.col("system") > 0), "II").otherwise("")
    number = lambda letter: F.length("audit") - F.length(F.replace("audit", F.lit(letter), F.lit("")))
    repairs = whole.withColumn("audit", F.concat("edits", closing)).select(
        "conv_id", "blank", "duplicate", "truncated", "audit",
        (F.length("roles") - 1 - F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)")) + F.col("repeats")).alias("illegal"),
        (DELETE * number("D") + INSERT * number("I") + REROLE * number("R") + INCOMPLETE * F.col("open")).alias("cost"))
    gaps = edits.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    digests = repaired_turns(turns, edits).mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    out = conversations.select("conv_id").distinct()
    for part in (gaps, repairs, digests):
        renamed = part.withColumnRenamed("conv_id", "of")
        out = out.join(renamed, out["conv_id"].eqNullSafe(renamed["of"]), "left").drop("of")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
