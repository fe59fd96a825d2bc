"""Repairing the turn structure of conversations.

A conversation may open with a system message and then holds pairs of a user's
and an assistant's turn: ``(s?(ua)+)?`` in initials of the roles.  Damaged ones
are parsed by that grammar with edits allowed: a turn is kept, given another role or deleted,
and missing turns are inserted, each at a price.  All parses go on side by side
in a graph-structured stack; stacks with equal tops are merged into the cheapest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
#: What each stack top becomes by shifting a role; an assistant's turn completes a pair, which is reduced to "pairs".
SHIFT = {"": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pairs"}, "pairs": {"u": "user"}}
#: The one role that a turn can be given, or be inserted with, on each stack top.
FITTING = {"": "user", "system": "user", "user": "assistant", "pairs": "user"}
#: Insertions that complete a conversation.
CLOSING = {"": 0, "system": 2, "user": 1, "pairs": 0}
LEGAL_PAIRS = ("su", "ua", "au")
#: A parse that costs more than this above another never catches up: inserting one
#: turn and deleting one system message let the cheaper one go on in the same way.
LEAD = INSERT + DELETE
#: Turns read before those are handed on that all parses agree on.
PENDING = 4096

_SPACE = r" \t\n\u000B\f\r"
_STEPS = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("edit", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("turn", T.LongType()),
        T.StructField("fault", T.StringType()),
        T.StructField("illegal", T.BooleanType()),
        T.StructField("cost", T.LongType()),
    ]
)


def _after_insertions(top: str) -> list[tuple[str, int]]:
    """Stack tops that up to two inserted turns lead to."""
    reached = [(top, 0)]
    for n in (1, 2):
        top = SHIFT[top][FITTING[top][0]]
        reached.append((top, n))
    return reached


_READY = {top: _after_insertions(top) for top in SHIFT}


class Parse:
    """All repairs of one conversation that may still turn out cheapest.

    ``heads`` holds for each stack top its cost, the rank of its edits in
    ASCII order among the heads, and its last node (the node before, edits).
    Edits end with the turn's own one, so none is the beginning of another
    and the order of two heads never changes later.
    """

    def __init__(self):
        self.heads = {"": (0, 0, [None, ""])}

    def read(self, initial: str, fault: str | None) -> None:
        best = {}

        def offer(top, cost, rank, edits, node):
            if top not in best or (cost, rank, edits) < best[top][:3]:
                best[top] = (cost, rank, edits, node)

        extra = TRUNCATED if fault == CUT else 0
        for top, (cost, rank, node) in self.heads.items():
            offer(top, cost + DELETE, rank, "D", node)
            if fault in (BLANK, DUPLICATE):
                continue
            for ready, inserted in _READY[top]:
                spent, edits = cost + INSERT * inserted + extra, "I" * inserted
                if initial in SHIFT[ready]:
                    offer(SHIFT[ready][initial], spent, rank, edits + "K", node)
                offer(SHIFT[ready][FITTING[ready][0]], spent + REROLE, rank, edits + "R", node)
        most = LEAD + min(cost for cost, _, _, _ in best.values())
        best = {top: head for top, head in best.items() if head[0] <= most}
        order = {key: n for n, key in enumerate(sorted((rank, edits) for _, rank, edits, _ in best.values()))}
        self.heads = {
            top: (cost, order[rank, edits], [node, edits]) for top, (cost, rank, edits, node) in best.items()
        }

    def agreed(self) -> list[str]:
        """Edits of the turns that all parses treat alike, which are then forgotten."""
        chains = []
        for _, _, node in self.heads.values():
            chain = []
            while node is not None:
                chain.append(node)
                node = node[0]
            chains.append(chain[::-1])
        common = 0
        while all(common < len(c) and c[common] is chains[0][common] for c in chains):
            common += 1
        if common < 2:
            return []
        edits = [node[1] for node in chains[0][1:common]]
        # The last common node begins the stack from now on.
        last = chains[0][common - 1]
        last[0], last[1] = None, ""
        return edits

    def close(self) -> tuple[int, list[str], int]:
        """Cost of the cheapest repair, its edits of the turns not handed on yet, and turns to insert at the end."""
        cost, _, top, node = min((c + INSERT * CLOSING[t], r, t, n) for t, (c, r, n) in self.heads.items())
        edits = []
        while node[0] is not None:
            edits.append(node[1])
            node = node[0]
        return cost, edits[::-1], CLOSING[top]


class Repairer:
    """Turns sorted by conversation in, repaired turns out."""

    def __init__(self):
        self.conversation = self.parse = None

    def _begin(self, key) -> None:
        self.conversation, self.parse, self.pending = key, Parse(), []
        self.top, self.step, self.initial, self.more = "", 0, None, PENDING

    def _emit(self, edit: str, role, text, turn=None, fault=None, illegal=None, cost=None) -> tuple:
        self.step += 1
        return (self.conversation[0], self.step - 1, edit, role, text, turn, fault, illegal, cost)

    def _insert(self) -> tuple:
        role = FITTING[self.top]
        self.top = SHIFT[self.top][role[0]]
        return self._emit("I", role, "")

    def _apply(self, edits: list[str]) -> Iterator[tuple]:
        for made, (turn, role, text, fault, illegal) in zip(edits, self.pending):
            for _ in made[:-1]:
                yield self._insert()
            edit = made[-1]
            if edit == "R":
                role = FITTING[self.top]
            if edit != "D":
                self.top = SHIFT[self.top][role[0]]
            yield self._emit(edit, *((None, None) if edit == "D" else (role, text)), turn, fault, illegal)
        del self.pending[: len(edits)]

    def finish(self) -> Iterator[tuple]:
        """What is left of the conversation, and a last row that has its cost."""
        if self.parse is None:
            return
        cost, edits, missing = self.parse.close()
        yield from self._apply(edits)
        for _ in range(missing):
            yield self._insert()
        yield self._emit("", None, None, cost=cost)

    def read(self, key, turn, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        if self.parse is None or key != self.conversation:
            yield from self.finish()
            self._begin(key)
        initial = role[:1]
        illegal = self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        self.pending.append((turn, role, text, fault, illegal))
        self.parse.read(initial, fault)
        if len(self.pending) >= self.more:
            yield from self._apply(self.parse.agreed())
            self.more = max(PENDING, 2 * len(self.pending))


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns in order within their conversations, each with its first ``fault``.

    A turn is blank without any character but white space, a duplicate if an earlier
    one has its role and text, and truncated if its last character other than
    white space does not end a sentence.
    """
    order = ["turn", "role", "text"]
    # All turns of a conversation are sorted in one place, on disk if need be, and read one after another.
    placed = turns.repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK)
        .when(F.col("again"), DUPLICATE)
        .when(~F.col("text").rlike(f"[.!?][{_SPACE}]*\\z"), CUT)
    )
    return placed.withColumn("again", again).withColumn("fault", fault).drop("again").sortWithinPartitions("conv_id", *order)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation with the cheapest edits that make its roles a legal sequence.

    ``turns`` holds conv_id, turn (a whole number), role and text; other columns
    are not read.  Keeping a turn is free, another role costs 2, deleting 3 (a
    must for blank and repeated turns), inserting an empty turn 2; a truncated turn
    that stays adds 1.  Of equally cheap repairs the one whose edits' initials
    come first in ASCII order is taken.

    Returns one row for each edit, numbered by ``step``: ``edit`` (K, R, D or I), the
    role and text after it (null if deleted), and of the turn that it came from
    ``turn``, ``fault`` and ``illegal`` (whether its role may not follow that of the
    turn before).  A last row without an edit has the conversation's ``cost``.
    Rows of a conversation lie one after another in one partition.

    A null role or text is read as one space.  Turns are taken in ascending order,
    null first, equal ones by role and text.  A conversation without rows has no result.
    A task holds only the turns whose edit is still open, whatever the conversation's length.
    """
    clean = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = with_faults(turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *clean))
    schema = T.StructType([turns.schema["conv_id"], *_STEPS.fields])
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64()]

    def repair(batches):
        repairer, kind = Repairer(), None

        def table(rows):
            columns = list(zip(*rows))
            made = [pa.array(c, k) for c, k in zip(columns, [kind, *kinds])]
            return pa.RecordBatch.from_arrays(made, schema.names)

        for batch in batches:
            kind = batch.column("conv_id").type
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")))
            if made := [out for key, *turn in rows for out in repairer.read((key,), *turn)]:
                yield table(made)
        if made := list(repairer.finish()):
            yield table(made)

    return turns.select("conv_id", "turn", "role", "text", "fault").mapInArrow(repair, schema)
