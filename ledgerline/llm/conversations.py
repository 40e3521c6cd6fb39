"""Repair the order of roles in damaged conversations at the least cost.

A repaired conversation is empty, or one optional system turn followed by pairs of a user
and an assistant turn.  In Chomsky normal form that grammar has a symbol for every pair of
states (p, q): all turns that lead from p to q, which is a turn alone or a symbol (p, r)
followed by (r, q).  A cell of the parse table covers a span of turns and holds the cheapest
(cost, audit) of each symbol; inserted turns are closed over in the cells of single turns.
Cells are combined bottom-up by span length.  As the roles form a regular language, every split of a
span gives the same minimum, so spans of 1, 2, 4, ... turns suffice and a
conversation costs time in proportion to its turns.  Long conversations are parsed in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import saved

BLOCK = 4096  #: turns of one conversation that are parsed together
WHITE = " \t\n\x0b\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5  #: costs; keeping a turn is free

START, SYSTEM, USER, ASSISTANT = range(4)  #: what the repaired conversation ends with so far
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)

#: (from state, to state) -> (cost, audit)
Cell = dict[tuple[int, int], tuple[int, str]]


def _better(cell: Cell, symbol: tuple[int, int], found: tuple[int, str]) -> None:
    if symbol not in cell or found < cell[symbol]:
        cell[symbol] = found


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            rest = right.get((r, q))
            if rest is not None:
                _better(out, (p, q), (cost + rest[0], audit + rest[1]))
    return out


def _insertions() -> Cell:
    """The cell of an empty span: nothing, or turns put in."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(3):  # no two states are further apart
        for (p, r), (cost, audit) in list(cell.items()):
            for initial in "ua":
                if (r, initial) in STEPS:
                    _better(cell, (p, STEPS[r, initial]), (cost + INSERT, audit + "I"))
    return cell


@lru_cache
def turn_cell(code: str) -> Cell:
    """The cell of one turn; ``code`` is its role's initial, in upper case if truncated, or ``d`` if it has to go."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    extra = TRUNCATED if code.isupper() else 0
    if code != "d":
        for (p, initial), q in STEPS.items():
            if initial == code.lower():
                _better(cell, (p, q), (extra, "K"))
            elif initial != "s":
                _better(cell, (p, q), (extra + REROLE, "R"))
    return joined(joined(_insertions(), cell), _insertions())


def parsed(codes: str) -> Cell:
    """The cell of a span of turns, combined from cells of spans half as long."""
    cells = [turn_cell(c) for c in codes]
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


CELLS = pa.list_(pa.struct({"p": pa.int32(), "q": pa.int32(), "cost": pa.int64(), "audit": pa.string()}))
PLANS = pa.struct({"cost": pa.int64(), "parts": pa.list_(pa.struct({"state": pa.int32(), "edits": pa.string()}))})


def _cells(codes: pa.Array) -> pa.Array:
    return pa.array([[{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in parsed(c).items()]
                     for c in codes.to_pylist()], CELLS)


def _chosen(cells: list) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a conversation and, for each of its blocks, the state before it and its audit."""
    best: dict[int, tuple[int, str, list]] = {START: (0, "", [])}
    for cell in cells:
        reached: dict[int, tuple[int, str, list]] = {}
        for c in cell:
            if c["p"] in best:
                cost, audit, path = best[c["p"]]
                found = (cost + c["cost"], audit + c["audit"])
                if c["q"] not in reached or found < reached[c["q"]][:2]:
                    reached[c["q"]] = (*found, [*path, (c["p"], c["audit"])])
        best = reached
    cost, _, path = min(best[q] for q in ENDS if q in best)
    return cost, path


def _plans(cells: pa.Array) -> pa.Array:
    chosen = [_chosen(blocks) for blocks in cells.to_pylist()]
    return pa.array([{"cost": cost, "parts": [{"state": s, "edits": e} for s, e in path]} for cost, path in chosen], PLANS)


def edited(state: int, edits: str, turns: list[dict]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that ``edits`` leave of a block."""
    rest = iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else {"role": "", "text": ""}
        if edit != "D":
            role = turn["role"] if edit == "K" else "assistant" if state == USER else "user"
            yield role, turn["text"]
            state = STEPS[state, role[0]]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):  # a block of turns at a time
            block, state, edits, turns = (batch.column(i)[row].as_py() for i in range(1, 5))
            left = list(edited(state, edits, turns))
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(0)[row].as_py()] * len(left), batch.schema.field(0).type),
                pa.array([block * 2 * BLOCK + i for i in range(len(left))], pa.int64()),
                pa.array([r for r, _ in left], pa.string()), pa.array([t for _, t in left], pa.string()),
            ], ["conv_id", "place", "role", "text"])


def checked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault: ``conv_id, turn, role, text, place, fault, illegal``.

    ``fault`` is blank, duplicate (role and text stood earlier in the conversation), truncated
    (the last character is no ``.``, ``!`` or ``?``) or NULL.  ``illegal`` marks a role that may not
    follow the one before it.
    """
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    talk = Window.partitionBy("conv_id").orderBy(*order)
    rows = rows.select("*", (F.row_number().over(talk) - 1).alias("place"),
                       F.concat(F.lag(F.left("role", F.lit(1))).over(talk), F.left("role", F.lit(1))).alias("step"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return rows.select(
        "conv_id", "turn", "role", "text", "place",
        F.when(end == "", "blank").when(nth > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").alias("fault"),
        F.coalesce(~F.col("step").isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation; returns ``(reports, repaired)``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns stand in the order
    of ``turn`` (NULL first), then role and text.  NULL texts and roles count as empty, and turns with a NULL
    ``conv_id`` as one conversation.  A turn can be kept, given the role user or assistant, or deleted, and
    empty turns can be put in.  Blank and duplicate turns are always deleted.

    ``reports`` has a row per conversation: ``conv_id, gaps`` (turn numbers missing between the
    first and last), ``blank, duplicate, truncated, illegal`` (turns with each fault), ``cost`` and ``audit``, the
    initials of the edits (Keep, Rerole, Delete, Insert).  Of equally cheap repairs the first audit in
    ASCII order counts.  ``repaired`` has the turns that remain: ``conv_id, place, role, text``, in the order of ``place``.
    An empty table gives two empty ones.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = checked_turns(turns)
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    held = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "role", "text")))
    blocks = saved(rows.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        held.alias("turns"), *faults, F.count_if("illegal").alias("illegal")), "conversations")

    cell = F.arrow_udf(_cells, "array<struct<p: int, q: int, cost: long, audit: string>>")
    plan = F.arrow_udf(_plans, "cost long, parts array<struct<state: int, edits: string>>")
    cells = blocks.select("conv_id", "block", "blank", "duplicate", "truncated", "illegal",
                          cell(F.array_join("turns.code", "")).alias("cell"))
    # One small cell stands for up to BLOCK turns.
    plans = saved(cells.groupBy("conv_id").agg(
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated", "illegal")],
        F.array_sort(F.collect_list(F.struct("block", "cell"))).alias("cells")).withColumn("plan", plan("cells.cell")).drop("cells"), "repairs")

    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    reports = plans.join(numbers.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", F.array_join("plan.parts.edits", "").alias("audit"))
    parts = plans.select(F.col("conv_id").alias("_id"), F.posexplode("plan.parts").alias("_block", "part"))
    repaired = blocks.join(parts, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block"))).select(
        "conv_id", "block", "part.state", "part.edits", "turns")
    return reports, repaired.mapInArrow(_repaired, f"conv_id {id_type}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of the ``role:text`` lines of each conversation: ``conv_id, sha256``.

    Turns stream through in order, so a long conversation takes no more memory than a short one.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if digest is None or conv != current:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield rows(done, batch.schema.field(0).type)
        if digest:
            yield rows([(current, digest.hexdigest())], batch.schema.field(0).type)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          ["conv_id", "sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(digests, f"conv_id {id_type}, sha256 string")
