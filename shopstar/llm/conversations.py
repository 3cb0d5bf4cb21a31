"""Repair of conversations that lost, repeated or mislabelled turns.

A sound conversation is an optional system turn, then user and assistant in turn,
with an answer at the end: ``(s?(ua)+)?`` over the roles' initials.  Damaged ones
are brought to that form by the cheapest edits: keep a turn, give it the other
role, delete it, or insert an empty one.

The edits come from weighted interval parsing.  Symbols of the repair grammar name
what stands before a span of turns and what stands at its end, so that every rule is
``(p, q) -> (p, r) (r, q)``; a cell holds the least (cost, edits) of each symbol over
a span.  Insertions are closed over in the cells of single turns.  Cells are joined
bottom-up, spans of one turn first, then of two, four and so on: with both ends in the
symbol, every cut of a span gives the same cell, so one cut is enough.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs

ship_with_udfs(__name__)

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Bytes of one conversation's turns that a task keeps in memory; more wait in a temporary file.
HELD = 64 << 20
#: Turns of a conversation whose edits are remembered, and how many such conversations are.
SHORT, REMEMBERED = 64, 100_000

#: What stands last, "-" for nothing yet, and what may follow it.
FOLLOWS = {("-", "s"): "s", ("-", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ENDS = "-a"

Cell = dict[tuple[str, str], tuple[int, str]]


def _least(found: Iterable[tuple[tuple[str, str], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, edits in found:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans together."""
    return _least(
        ((p, q), (a + b, one + two)) for (p, r), (a, one) in left.items() for (s, q), (b, two) in right.items() if r == s
    )


class EditParser:
    """Finds the cheapest edits; remembers the cells of single turns and the edits of short conversations."""

    def __init__(self) -> None:
        nothing = {(p, p): (0, "") for p in "-sua"}
        one = nothing | {(p, q): (INSERT, "I") for (p, role), q in FOLLOWS.items() if role != "s"}
        #: The cell of no turns at all: the cheapest insertions between any two symbols.
        self.insertions = joined(one, one)
        self.turns: dict[str, Cell] = {}
        self.short: dict[str, str] = {}

    def turn(self, code: str) -> Cell:
        """The cell of one turn: ``x`` must go, else its role's initial, in upper case if it is truncated."""
        if code not in self.turns:
            edits = [((p, p), (DELETE, "D")) for p in "-sua"]
            worse = TRUNCATED if code.isupper() else 0
            for (p, role), q in FOLLOWS.items():
                if role == code.lower():
                    edits.append(((p, q), (worse, "K")))
                if role != "s" and code != "x":
                    edits.append(((p, q), (worse + REROLE, "R")))
            self.turns[code] = joined(joined(self.insertions, _least(edits)), self.insertions)
        return self.turns[code]

    def edits(self, codes: str) -> str:
        """Initials of the cheapest edits, in order; of equally cheap ones, the first in ASCII order."""
        if codes in self.short:
            return self.short[codes]
        cells = [self.turn(c) for c in codes] or [self.insertions]
        while len(cells) > 1:
            pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
            cells = pairs + cells[2 * len(pairs) :]
        found = min(cells[0]["-", end] for end in ENDS if ("-", end) in cells[0])[1]
        if len(codes) <= SHORT and len(self.short) < REMEMBERED:
            self.short[codes] = found
        return found


class _Rows:
    """Record batches in order of arrival; those beyond ``HELD`` bytes wait in a temporary file."""

    def __init__(self) -> None:
        self.held: list[pa.RecordBatch] = []
        self.file = None

    def add(self, batch: pa.RecordBatch) -> None:
        self.held.append(batch)
        if sum(b.nbytes for b in self.held) > HELD:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, batch.schema)
            for b in self.held:
                self.writer.write_batch(b)
            self.held = []

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        if self.file is not None:
            self.writer.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
            self.file.close()
        yield from self.held


def _edited(parser: EditParser, conversations: list[list[str]]) -> Iterator[tuple[int, str, str | None, int | None]]:
    """``(row, edit, new role, place)`` for each edit; an inserted turn names a row beside it."""
    row = 0
    for parts in conversations:
        edits = parser.edits("".join(parts))
        first, place = row, 0
        system = (len(edits) - edits.count("D")) % 2
        for edit in edits:
            if edit == "D":
                yield row, edit, None, None
            else:
                role = ("user", "assistant")[(place - system) % 2] if edit != "K" else None
                yield max(first, row - 1) if edit == "I" else row, edit, role, place
                place += 1
            row += edit != "I"


def _rewritten(parser: EditParser, rows: _Rows, conversations: list[list[str]]) -> Iterator[pa.RecordBatch]:
    edits = _edited(parser, conversations)
    following = next(edits, None)
    before = 0
    for batch in rows:
        mine = []
        while following and following[0] < before + batch.num_rows:
            mine.append(following)
            following = next(edits, None)
        at, edit, role, place = zip(*mine)
        at, edit = pa.array(np.array(at) - before), pa.array(edit)
        old = batch.take(at)
        new = pc.equal(edit, "I")
        nothing = pa.scalar(None, pa.string())
        yield pa.RecordBatch.from_pydict({
            "conv_id": old["conv_id"],
            "place": pa.array(place, pa.int64()),
            "turn": pc.if_else(new, pa.scalar(None, old["turn"].type), old["turn"]),
            "role": pc.coalesce(pa.array(role, pa.string()), old["role"]),
            "text": pc.if_else(new, "", old["text"]),
            "edit": edit,
            "fault": pc.if_else(new, nothing, old["fault"]),
            "old_role": pc.if_else(new, nothing, old["role"]),
        })
        before += batch.num_rows


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite conversations that arrive one after the other, each as soon as it is complete."""
    parser, rows, conversations, last_id = EditParser(), _Rows(), [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy(zero_copy_only=False)
        starts = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)])).tolist()
        codes = "".join(batch["code"].to_pylist())
        for a, b in zip(starts, starts[1:]):
            if not conversations or ids[a] != last_id:
                if b == len(ids) and conversations:  # all before this one are complete
                    if a:
                        rows.add(batch.slice(0, a))
                    yield from _rewritten(parser, rows, conversations)
                    rows, conversations, batch = _Rows(), [], batch.slice(a)
                conversations.append([])
                last_id = ids[a]
            conversations[-1].append(codes[a:b])
        rows.add(batch)
    if conversations:
        yield from _rewritten(parser, rows, conversations)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits of every conversation, in order, deleted turns included.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are
    taken by ``turn``, nulls first, then by role and text.  A null role or text counts
    as one space.  A turn is *blank* without a character other than ASCII white space,
    else a *duplicate* if the conversation had its role and text before, else
    *truncated* if it does not end in ``.``, ``!`` or ``?``.  Blank and duplicate turns
    are deleted.

    Returns ``conv_id, place, turn, role, text, edit, fault, old_role``: ``edit`` is K,
    R, D or I, ``place`` counts the turns that remain and is null for deleted ones, and
    inserted turns have an empty text and no ``turn``.  Rows of a conversation stand
    together and in order within a partition.  No rows give no rows.

    A conversation is read by one task, which holds a byte a turn and at most ``HELD``
    bytes of its texts.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(body == "", "blank").when(F.col("seen") > 1, "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), "x").otherwise(initial)
    rows = rows.withColumn("seen", seen).withColumn("fault", fault).withColumn("code", code)
    ordered = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
    types = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return ordered.drop("seen").mapInArrow(
        _repair,
        f"conv_id {types['conv_id']}, place long, turn {types['turn']}, role string, text string, "
        "edit string, fault string, old_role string",
    )


class _Summary:
    """Counts of one conversation's faults and edits, and a digest of what it becomes."""

    SOUND = {"su", "ua", "au"}
    COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.lead = ""

    def add(self, place, turn, role, text, edit, fault, old_role) -> None:
        self.edits.append(edit)
        self.cost += self.COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            self.illegal += self.role is not None and self.role + old_role[:1] not in self.SOUND
            self.role = old_role[:1]
        if edit != "D":
            self.digest.update(f"{self.lead}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.lead = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    now = None

    def table(done: list[_Summary], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*(s.row() for s in done)), kinds)], names)

    for batch in batches:
        done = []
        columns = (batch[c].to_pylist() for c in ("conv_id", "place", "turn", "role", "text", "edit", "fault", "old_role"))
        for conv_id, *edit in zip(*columns):
            if now is None or conv_id != now.conv_id:
                done += [now] if now else []
                now = _Summary(conv_id)
            now.add(*edit)
        if done:
            yield table(done, batch["conv_id"].type)
    if now:
        yield table([now], batch["conv_id"].type)


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns``: its faults, the edits and a digest of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal``
    the neighbours whose roles may not follow each other, ``cost`` and ``audit`` are the
    edits' cost and initials, and ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines.  See :func:`repaired_turns` for everything else.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return repaired_turns(turns).mapInArrow(
        _summaries,
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string",
    )
