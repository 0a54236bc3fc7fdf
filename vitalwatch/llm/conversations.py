"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

The cheapest edits are found by Viterbi search over what may come next. Each
edit is a node of a tree that points back to the edit before it and counts
those that build on it. As long as a node has one successor and ends no path
itself, all surviving paths run through that successor, so it is settled: it is
given out and leaves memory. A task thus reads a conversation in order and
holds its unsettled end only: a few turns as a rule, but a whole run of turns of
one role, as its first edit depends on its length. Paths at equal cost compare by
their whole unsettled ends; each carries its rank among the survivors for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an edit costs, by its initial: keep, rerole, delete, insert. A turn cut short that stays costs CUT more.
COSTS, CUT = {"K": 0, "R": 3, "D": 4, "I": 3}, 3
#: What has come so far: nothing, a system turn, a user turn, a whole exchange. A conversation may end with nothing or a whole exchange.
START, SYSTEM, USER, WHOLE = range(4)
#: The role that an edit gives a turn after each of these, and what has come then.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", WHOLE), WHOLE: ("user", USER)}
#: What has come after a turn that keeps its role, by that role's initial.
KEPT = {(START, "s"): SYSTEM} | {(state, role[0]): after for state, (role, after) in NEXT.items()}
BLANKS = " \t\n\x0b\f\r"
#: Edits, or characters of their texts, that are given out together.
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000


class _Edit:
    """An edit in the tree: ``row`` is what it gives out, ``later`` the edits that build on it, ``last`` whether a path ends here."""

    __slots__ = ("before", "last", "later", "row")

    def __init__(self, before: _Edit | None, row: tuple) -> None:
        self.before, self.row, self.last, self.later = before, row, True, []
        if before:
            before.later.append(self)


class Repair:
    """The search for the cheapest edits of one conversation, turn by turn.

    ``ends`` has the best path for each state: its cost, its order and its last
    edit. The order is a rank, by the initials up to the last turn's edit, and
    the initials since.
    """

    def __init__(self) -> None:
        self.root = _Edit(None, ())
        self.ends = {START: (0, (0, ""), self.root)}
        self._insert()

    def _end(self, edit: _Edit) -> None:
        """No path ends at ``edit`` any more; what no path needs leaves the tree."""
        edit.last = False
        while edit is not self.root and not edit.last and not edit.later:
            edit.before.later.remove(edit)
            edit = edit.before

    def _offer(self, state: int, path: tuple, row: tuple) -> None:
        """Let ``path`` with one more edit, which gives out ``row``, end in ``state`` if none is better there."""
        cost, (rank, since), edit = path
        cost, order = cost + row[1], (rank, since + row[0])
        held = self.ends.get(state)
        if held is None or (cost, order) < held[:2]:
            if held:
                self._end(held[2])
            self.ends[state] = cost, order, _Edit(edit, row)

    def _insert(self) -> None:
        """Offer an empty turn after each path, the cheapest path first, and rank the paths anew."""
        done: set[int] = set()
        while len(done) < len(self.ends):
            state = min((s for s in self.ends if s not in done), key=lambda s: self.ends[s][0])
            done.add(state)
            role, after = NEXT[state]
            if after not in done:
                self._offer(after, self.ends[state], ("I", COSTS["I"], None, None, None, role, ""))
        # A path up to a turn's edit is never the beginning of another one, so what follows doesn't change their order.
        upto = {state: (rank, since.rstrip("I")) for state, (_, (rank, since), _) in self.ends.items()}
        ranks = {path: n for n, path in enumerate(sorted(set(upto.values())))}
        for state, (cost, (_, since), edit) in self.ends.items():
            self.ends[state] = cost, (ranks[upto[state]], since[len(upto[state][1]) :]), edit

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        """Take the next turn."""
        old, self.ends = self.ends, {}
        for state, path in old.items():
            self._offer(state, path, ("D", COSTS["D"], fault, turn, role, None, None))
            if fault in ("blank", "duplicate"):
                continue
            cut = CUT if fault == "truncated" else 0
            kept = KEPT.get((state, role[:1]))
            if kept is not None:
                self._offer(kept, path, ("K", COSTS["K"] + cut, fault, turn, role, role, text))
            name, after = NEXT[state]
            self._offer(after, path, ("R", COSTS["R"] + cut, fault, turn, role, name, text))
        self._insert()
        for *_, edit in old.values():
            self._end(edit)
        # After a whole exchange all can follow that can here, but for a kept system turn, which can be deleted.
        for state, more in ((START, COSTS["D"]), (SYSTEM, 0)):
            if state in self.ends and self.ends[state][0] > self.ends[WHOLE][0] + more:
                self._end(self.ends.pop(state)[2])

    def settled(self) -> Iterator[tuple]:
        """The edits that no later turn can change and that were not given yet."""
        while len(self.root.later) == 1 and not self.root.last:
            self.root = self.root.later[0]
            self.root.before = None
            yield self.root.row

    def finish(self) -> Iterator[tuple]:
        """The rest of the cheapest edits, as the conversation ends here."""
        *_, edit = min((self.ends[s] for s in (START, WHOLE) if s in self.ends), key=lambda path: path[:2])
        rest = []
        while edit is not self.root:
            rest.append(edit.row)
            edit = edit.before
        yield from reversed(rest)


_EDITS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("edit", pa.string()),
        ("cost", pa.int64()),
        ("fault", pa.string()),
        ("turn", pa.int64()),
        ("old_role", pa.string()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; ``text`` is the position of the column with long texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text] or "")
        if len(held) == BATCH_ROWS or size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def _fault(text: str, again: bool) -> str | None:
    end = text.rstrip(BLANKS)[-1:]
    return "blank" if not end else "duplicate" if again else None if end in ".!?" else "truncated"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of each conversation, from its turns in order."""
    repair, conversation = None, None
    for batch in batches:
        for conv_id, turn, role, text, again in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if repair is None or conv_id != conversation:
                if repair:
                    yield from ((conversation, *row) for row in repair.finish())
                repair, conversation = Repair(), conv_id
            repair.add(turn, role, text, _fault(text, again))
            yield from ((conversation, *row) for row in repair.settled())
    if repair:
        yield from ((conversation, *row) for row in repair.finish())


def repair_edits(turns: DataFrame) -> DataFrame:
    """(conv_id, edit, cost, fault, turn, old_role, role, text): the cheapest edits that put each conversation of ``turns`` in order.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns
    count in the order of their number, those without one first, equal numbers
    by role and text. An edit keeps a turn (K), gives it the role of user or
    assistant (R), deletes it (D) or inserts an empty one (I), so that exchanges
    of a user and an assistant remain, after one system turn at most. ``fault``
    is the first that holds: blank, duplicate of an earlier turn's role and text,
    truncated (without a closing mark at its end). Blank turns and duplicates
    are always deleted. Of equally cheap edits those with the first initials in
    ASCII order are taken.

    A null role or text counts as one space, and an empty role fits nowhere.
    Rows without a conv_id form one conversation. An empty table gives an
    empty result. Rows of a conversation come in order within their partition,
    whatever its length, as one task reads it from disk turn by turn.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text")).repartition("conv_id")
    first = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    turns = turns.withColumn("again", first > 1).sortWithinPartitions("conv_id", "turn", "role", "text")
    shape = "conv_id long, edit string, cost long, fault string, turn long, old_role string, role string, text string"
    return turns.mapInArrow(lambda batches: _batches(_repaired(batches), _EDITS, 7), shape)


class _Audit:
    """What the edits of one conversation amount to, taken in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.low, self.high, self.illegal, self.cost = 0, None, None, 0, 0
        self.role, self.edits, self.texts = None, [], hashlib.sha256()
        self.begun = False

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.cost += cost
        self.edits.append(edit)
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if turn is not None:
                self.low = turn if self.low is None else self.low
                self.turns += turn != self.high
                self.high = turn
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
        if role is not None:
            self.texts.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self, conv_id: int | None) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return conv_id, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.edits), self.texts.hexdigest()


_AUDITS = pa.schema(
    [("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    audit, conversation = None, None
    for batch in batches:
        for conv_id, *edit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if audit is None or conv_id != conversation:
                if audit:
                    yield audit.row(conversation)
                audit, conversation = _Audit(), conv_id
            audit.add(*edit)
    if audit:
        yield audit.row(conversation)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and the edits of ``repair_edits`` in short.

    gaps counts the numbers missing between a conversation's first and last
    turn; illegal the neighbours whose roles can't follow each other; cost and
    audit are the edits' sum and initials. repaired_sha256 is the checksum of
    the repaired turns as lines of ``role:text``. Odd rows count as there.
    """
    shape = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return repair_edits(turns).mapInArrow(lambda batches: _batches(_audited(batches), _AUDITS, 7), shape)
