"""Repair the turns of conversations at the least cost, and list the edits.

A conversation is well formed when the initials of its roles read ``(s?(ua)+)?``:
a system row if any, then user and assistant in turn.  Every row is kept (free),
given the role user or assistant (1) or deleted (2); a row without text may be put in
anywhere (5).  Blank rows and rows whose role and text came before must go; a row
that ends without ``.``, ``!`` or ``?`` costs 5 more if it stays.  The audit lists the
edits by initial (K, R, D, I); of equally cheap ones the least in ASCII order is taken.

After any edits a conversation is in one of four states: nothing yet, or last a
system, user or assistant row.  A conversation is halved again and again.  Where two
halves meet, the costs of reaching each state from the front and of going on from
it to the back decide where to cross; ties go to the lesser audit.  All halves of
one length are treated at once, from rows up for the costs and back down for the
crossings, so memory grows with the number of rows, not with its square.

Rows are reduced to one letter each before a conversation is gathered, so a long one
takes a byte a row, like the audit itself.  Texts are only read again to apply the
edits, as a sorted stream.

Rows stand in order of turn (null first), then of role, then of a hash of the text;
equal rows count as repeats.  A null role or text reads as one space.  Roles other
than system, user and assistant are known by their initials, and need a new role if
these are not s, u or a.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.corpus import written

#: Rows of a conversation that are halved in memory at once.
BLOCK_ROWS = 1 << 15

_INITIALS = "sua"
_FAULTS = ["fine", "truncated", "blank", "duplicate"]
_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["conv_id", "turn", "role", "h1", "h2"]

# States: nothing yet, after a system row, after a user row, after an assistant row.
_USER, _ASSISTANT = 2, 3
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_FAR = 1 << 40
#: Edits and cost that complete a conversation which is in each state.
_TAIL = ["", "II", "I", ""]
_TAIL_COST = np.array([0, 10, 5, 0])


def _forced(state: int) -> int:
    """The state after a row that fits, whatever it takes."""
    return _ASSISTANT if state == _USER else _USER


def _row_edits(initial: str, fault: str, start: int) -> Iterator[tuple[int, int, str]]:
    """``(end, cost, edits)`` for one row, with rows put in before it or not."""
    state = start
    for inserted in range(4):
        before, cost = "I" * inserted, 5 * inserted
        yield state, cost + 2, before + "D"
        if fault in ("fine", "truncated"):
            cost += 5 * (fault == "truncated")
            yield _forced(state), cost + 1, before + "R"
            if (state, initial) in _NEXT:
                yield _NEXT[state, initial], cost, before + "K"
        state = _forced(state)


def _row_tables() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cost, order and edits from each state to each, for every kind of row.

    The last kind is no row at all.  The order tells which of the edits that start
    alike come first in ASCII order."""
    kinds = [*product(["s", "u", "a", "other"], _FAULTS)]
    cost = np.full((len(kinds) + 1, 4, 4), _FAR)
    order = np.zeros(cost.shape, np.int64)
    edits = [""] * cost.size
    for kind, (initial, fault) in enumerate(kinds):
        for start in range(4):
            best = {}
            for end, price, letters in _row_edits(initial, fault, start):
                best[end] = min(best.get(end, (_FAR, "")), (price, letters))
            for rank, (letters, price, end) in enumerate(sorted((w, p, e) for e, (p, w) in best.items())):
                cost[kind, start, end], order[kind, start, end] = price, rank
                edits[(kind * 4 + start) * 4 + end] = letters
    cost[-1, range(4), range(4)] = 0
    return cost, order, edits


_COST, _ORDER, _EDITS = _row_tables()
_NO_ROW = len(_COST) - 1


def _crossing(front, back, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The state in which two halves meet, given the outer states."""
    at = np.arange(len(start))
    total = (front[0][at, start] + back[0][at, :, end]) * 4 + front[1][at, start]
    return total.argmin(1)


def _joined(front, back) -> tuple[np.ndarray, np.ndarray]:
    """Cost and order of two halves together, from each state to each."""
    total = (front[0][:, :, :, None] + back[0][:, None]) * 4 + front[1][:, :, :, None]
    meet = total.argmin(2)
    cost = np.minimum(np.take_along_axis(total, meet[:, :, None], 2)[:, :, 0] // 4, _FAR)
    node, start, end = np.ogrid[:len(meet), :4, :4]
    place = front[1][node, start, meet] * 4 + back[1][node, meet, end]
    return cost, place.argsort(2).argsort(2)


class Halves:
    """Sequences of steps, halved down to single steps; all of one level at once.

    ``cost`` and ``order`` hold one matrix for each step, ``first`` the range of each
    sequence.  A sequence of odd length is filled up with a step that does nothing."""

    def __init__(self, cost: np.ndarray, order: np.ndarray, first: np.ndarray):
        self.levels = []
        counts = np.diff(first)
        while counts.max(initial=0) > 1:
            odd = counts % 2
            gaps = np.cumsum(counts)[odd > 0]
            cost = np.insert(cost, gaps, _COST[_NO_ROW], 0)
            order = np.insert(order, gaps, _ORDER[_NO_ROW], 0)
            front, back = (cost[::2], order[::2]), (cost[1::2], order[1::2])
            self.levels.append((front, back, gaps))
            cost, order = _joined(front, back)
            counts = (counts + odd) // 2
        self.whole = cost, order

    def states(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states before and after every step, given those around each sequence."""
        for front, back, gaps in reversed(self.levels):
            middle = _crossing(front, back, start, end)
            start, end = (np.stack(pair, 1).reshape(-1) for pair in ((start, middle), (middle, end)))
            filled = gaps + np.arange(len(gaps))
            start, end = np.delete(start, filled), np.delete(end, filled)
        return start, end


def _groups(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of neighbours with at most so many rows in all, one at least."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + most, "right")))
        yield slice(at, to)
        at = to


def cheapest_edits(blocks: list[np.ndarray], first: np.ndarray, block_rows: int) -> tuple[np.ndarray, list[str]]:
    """The cost of each conversation and the edits of each of its blocks.

    ``blocks`` hold the kinds of rows; conversation ``i`` has the blocks ``first[i]`` up
    to ``first[i + 1]``, one at least."""
    cuts = np.append(0, np.cumsum([-(-len(b) // block_rows) for b in blocks]))
    blocks = [b[at:at + block_rows] for b in blocks for at in range(0, len(b), block_rows)]
    sizes = np.array([len(b) for b in blocks], np.int64)

    def halved(part: slice) -> tuple[np.ndarray, Halves]:
        kinds = np.concatenate(blocks[part]).astype(np.int64)
        return kinds, Halves(_COST[kinds], _ORDER[kinds], np.append(0, np.cumsum(sizes[part])))

    whole = [halved(part)[1].whole for part in _groups(sizes, block_rows)]
    above = Halves(*(np.concatenate(x) for x in zip(*whole, strict=True)), cuts[first])
    total = (above.whole[0][:, 0] + _TAIL_COST) * 4 + above.whole[1][:, 0]
    last = total.argmin(1)
    start, end = above.states(np.zeros(len(last), np.int64), last)
    edits = []
    for part in _groups(sizes, block_rows):
        kinds, halves = halved(part)
        before, after = halves.states(start[part], end[part])
        letters = [_EDITS[i] for i in ((kinds * 4 + before) * 4 + after).tolist()]
        at = 0
        for size in sizes[part].tolist():
            edits.append("".join(letters[at:at + size]))
            at += size
    for end, state in zip(cuts[first[1:]].tolist(), last.tolist(), strict=True):
        edits[end - 1] += _TAIL[state]
    return total.min(1) // 4, ["".join(edits[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def _reduced(rows: DataFrame) -> DataFrame:
    """Rows in which the text is two hashes and its look, one for all equal rows."""
    text = F.rtrim("text", F.lit(_SPACE))
    look = (F.when(text == "", F.lit("blank")).when(text.rlike("[.!?]\\z"), F.lit("fine"))
            .otherwise(F.lit("truncated")))
    return rows.select("conv_id", "turn", "role", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"),
                       look.alias("look")).groupBy(*_KEY, "look").agg(F.count(F.lit(1)).alias("copies"))


def _beside(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of the same names; a null equals a null."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in names})
    return left.join(right, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]), how)


def _coded(rows: DataFrame) -> DataFrame:
    """One letter for each row: its role's initial and its first fault."""
    reduced = _reduced(rows)
    same = ["conv_id", "role", "h1", "h2"]
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    earliest = reduced.groupBy(*same).agg(F.min(turn).alias("earliest"))
    initial = F.instr(F.lit(_INITIALS), F.substring("role", 1, 1))
    initial = F.when((initial == 0) | (F.col("role") == ""), F.lit(len(_INITIALS))).otherwise(initial - 1)

    def letter(fault):
        return F.char(F.lit(65) + initial * len(_FAULTS) + fault)

    look = F.array_position(F.array(*map(F.lit, _FAULTS)), F.col("look")) - 1
    repeat = F.when(F.col("look") == "blank", look).otherwise(F.lit(_FAULTS.index("duplicate")))
    first = F.when(turn == F.col("earliest"), look).otherwise(repeat)
    return _beside(reduced, earliest, same).select(*_KEY, F.concat(
        letter(first), F.repeat(letter(repeat), (F.col("copies") - 1).cast("int"))).alias("kinds"))


_BLOCK = ("conv_id long, turn long, role string, h1 long, h2 int, last_turn long, first_turn long, "
          "turns long, kinds string")


def _blocks(block_rows: int):
    """Neighbouring rows of a conversation as one, named by the first."""
    names = [part.split()[0] for part in _BLOCK.split(", ")]

    def closed(rows: list[dict]) -> list:
        turns = [r["turn"] for r in rows if r["turn"] is not None]
        return [*(rows[0][c] for c in _KEY), turns[-1] if turns else None, turns[0] if turns else None,
                len(set(turns)), "".join(r["kinds"] for r in rows)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if rows and (row["conv_id"] != rows[0]["conv_id"] or size >= block_rows):
                    out.append(closed(rows))
                    rows, size = [], 0
                rows.append(row)
                size += len(row["kinds"])
            if out:
                yield _rows(out, names)
        if rows:
            yield _rows([closed(rows)], names)
    return run


def _rows(rows: list, names: list[str]) -> pa.RecordBatch:
    kinds = {"role": pa.string(), "kinds": pa.string(), "edits": pa.string(), "h2": pa.int32()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLACE = "array<struct<turn: bigint, role: string, h1: bigint, h2: int>>"


def _solve(block_rows: int):
    """Faults, cost and edits of whole conversations, given their blocks in order."""
    legal = np.zeros((5, 5), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("blocks").to_pylist()
            blocks = [np.frombuffer(b["kinds"].encode(), np.uint8) - 65 for x in lists for b in x]
            first = np.append(0, np.cumsum([len(x) for x in lists]))
            cost, edits = cheapest_edits(blocks, first, block_rows)
            out = []
            for i, parts in enumerate(lists):
                kinds = np.concatenate(blocks[first[i]:first[i + 1]])
                faults = np.bincount(kinds % len(_FAULTS), minlength=len(_FAULTS))
                roles = kinds // len(_FAULTS)
                gaps, last = 0, None
                for part in (p for p in parts if p["turns"]):
                    gaps += part["last_turn"] - part["first_turn"] + 1 - part["turns"]
                    if last is not None:
                        gaps += max(part["first_turn"] - last - 1, 0)
                    last = part["last_turn"]
                out.append((gaps, faults[2], faults[3], faults[1], (~legal[roles[:-1], roles[1:]]).sum(), cost[i]))
            places = [[{k: b[k] for k in ("turn", "role", "h1", "h2")} for b in x] for x in lists]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(np.array(c, np.int64)) for c in zip(*out, strict=True)),
                 pa.array(places, pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()),
                                                      ("h1", pa.int64()), ("h2", pa.int32())]))),
                 pa.array([edits[first[i]:first[i + 1]] for i in range(len(lists))], pa.list_(pa.string()))],
                ["conv_id", *_COUNTS, "places", "edits"])
    return run


def _plain(conversations: DataFrame) -> DataFrame:
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def find_edits(conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per conversation its faults, the cost of the repair, and the edits in blocks.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the
    neighbours that may not follow one another; ``places`` names the first row of each
    block of ``edits``.  Conversations without rows have none here either."""
    nulls_first = [F.col("turn").asc_nulls_first() if c == "turn" else F.col(c) for c in _KEY]
    blocks = (_coded(_plain(conversations)).repartitionByRange(*nulls_first).sortWithinPartitions(*nulls_first)
              .mapInArrow(_blocks(block_rows), _BLOCK))
    gathered = (blocks.withColumn("timed", F.col("turn").isNotNull()).groupBy("conv_id").agg(F.sort_array(
        F.collect_list(F.struct("timed", "turn", "role", "h1", "h2", "last_turn", "first_turn", "turns", "kinds")))
        .alias("blocks")))
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return written(gathered.mapInArrow(
        _solve(block_rows), f"conv_id long, {counts}, places {_PLACE}, edits array<string>"), "conversation-edits")


class _Applied:
    """The rows of one conversation after its edits, as they come."""

    def __init__(self):
        self.edits, self.at, self.last = "", 0, ""

    def _added(self, role: str, text: str) -> tuple[str, str]:
        self.last = role[:1]
        return role, text

    def _wanted(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.edits[self.at:self.at + 1] == "I":
            self.at += 1
            yield self._added(self._wanted(), "")

    def row(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            yield self._added(role if edit == "K" else self._wanted(), text)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, applied, place = None, _Applied(), 0
    names = ["conv_id", "place", "role", "text"]

    def table(out: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names)

    for batch in batches:
        out = []
        for conv_id, role, text, edits in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "role", "text", "edits")), strict=True):
            found: list = []
            if edits is not None:  # comes before the rows of its block
                if conv_id != conversation:
                    out += [(conversation, place + i, *r) for i, r in enumerate(applied.inserted())]
                    conversation, applied, place = conv_id, _Applied(), 0
                else:
                    found = list(applied.inserted())
                applied.edits, applied.at = edits, 0
            else:
                found = list(applied.row(role, text))
            out += [(conversation, place + i, *r) for i, r in enumerate(found)]
            place += len(found)
        if out:
            yield table(out)
    left = [(conversation, place + i, *r) for i, r in enumerate(applied.inserted())]
    if left:
        yield table(left)


def repaired(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The rows after the edits: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    All rows of a conversation come from one task in order, as a stream."""
    rows = _plain(conversations).select(
        "conv_id", "turn", "role", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"),
        F.lit(1).alias("after"), "text", F.lit(None).cast("string").alias("edits"))
    blocks = edits.select("conv_id", F.inline(F.arrays_zip("places", "edits"))).select(
        "conv_id", "places.*", F.lit(0).alias("after"), F.lit(None).cast("string").alias("text"), "edits")
    order = [F.col("turn").asc_nulls_first() if c == "turn" else F.col(c) for c in [*_KEY, "after"]]
    return (rows.unionByName(blocks).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_apply, "conv_id long, place long, role string, text string"))


def digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each conversation: ``role:text`` of its rows, joined by line feeds.

    ``rows`` come from ``repaired``, whose order is used as it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, done = None, None, []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*done, strict=True), (pa.int64(), pa.string()), strict=True)], ["conv_id", "sha256"])

        for batch in batches:
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield table()
                done = []
        if digest:
            done = [(conversation, digest.hexdigest())]
            yield table()
    return rows.mapInArrow(run, "conv_id long, sha256 string")


def repair_report(conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Faults, cheapest repair and digest of the result, for each conversation."""
    edits = find_edits(conversations, block_rows)
    return (_beside(edits, digests(repaired(conversations, edits)), ["conv_id"], "left")
            .select("conv_id", *_COUNTS, F.array_join("edits", "").alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
