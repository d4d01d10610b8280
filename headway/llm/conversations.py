"""Repair of conversations by the cheapest edits that restore the order of speakers.

A sound conversation has turns of user and assistant in alternation, ending with
the assistant, after at most one system turn.  Each turn can be kept (K), given the
other speaker's role (R) or deleted (D), and empty turns can be inserted (I).  The
letters of all edits in order are the conversation's audit; of equally cheap
audits the first in ASCII order is taken.

For each place in the sound order the cheapest edits so far are kept as a chain of
nodes, so audits that begin alike share their beginning.  Every node knows its
ancestors at distances of 1, 2, 4 and so on and a hash of its whole audit, which
finds where two audits part in logarithmic time.  Once all chains agree on
their beginning, its turns are given out and forgotten: a task holds the turns since
then, not the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
ROLES = {"u": "user", "a": "assistant"}
# Places in the sound order: at the start, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
EDITS = "conv_id {key}, edit string, turn {turn}, role string, text string, fault string, repaired_role string"
AUDITS = ("conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
FIRST_COMMIT = 64
ROWS_OUT = 4096


class Edit:
    """The last edit of an audit, linked to those before it."""

    __slots__ = ("letter", "role", "depth", "hash", "up")

    def __init__(self, letter: str, role: str | None, before: Edit | None):
        self.letter, self.role = letter, role
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(letter)) % (2**61 - 1) if before else 0
        self.up = []
        while before:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def ancestor(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[min((node.depth - depth).bit_length(), len(node.up)) - 1]
        return node


def _same(a: Edit, b: Edit) -> bool:
    """Whether two audits of one length are equal; equal hashes are checked letter by letter."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        if not a.up or not b.up:
            return not a.up and not b.up
        a, b = a.up[0], b.up[0]
    return True


def _parting(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two audits differ, or twice the end of the shorter one if they don't."""
    depth = min(a.depth, b.depth)
    a, b = a.ancestor(depth), b.ancestor(depth)
    if _same(a, b):
        return a, a
    for k in reversed(range(min(len(a.up), len(b.up)))):
        if k < min(len(a.up), len(b.up)) and not _same(a.up[k], b.up[k]):
            a, b = a.up[k], b.up[k]
    return a, b


def _before(a: Edit, b: Edit) -> bool:
    """Whether the audit that ends with ``a`` comes before the other in ASCII order."""
    x, y = _parting(a, b)
    return x.letter < y.letter if x is not y else a.depth < b.depth


class Repair:
    """The cheapest audits of one conversation, turn by turn."""

    def __init__(self):
        self.root = Edit("", None, None)
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.root)}
        self._insert()

    def _offer(self, found: dict, place: int, cost: int, letter: str, role: str | None, before: Edit) -> None:
        old = found.get(place)
        if old is None or cost < old[0]:
            found[place] = cost, Edit(letter, role, before)
        elif cost == old[0]:
            new = Edit(letter, role, before)
            if _before(new, old[1]):
                found[place] = cost, new

    def _insert(self) -> None:
        for role, places in (("u", (START, SYSTEM, ASSISTANT)), ("a", (USER,))):
            for place in places:
                if place in self.best:
                    cost, node = self.best[place]
                    self._offer(self.best, NEXT[place, role], cost + INSERT, "I", ROLES[role], node)

    def turn(self, role: str, fault: str | None) -> None:
        found: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for place, (cost, node) in self.best.items():
            self._offer(found, place, cost + DELETE, "D", None, node)
            if fault in (None, "truncated"):
                for initial in {role[:1], "u", "a"}:
                    to = NEXT.get((place, initial))
                    if to is not None and initial == role[:1]:
                        self._offer(found, to, cost + extra, "K", role, node)
                    elif to is not None:
                        self._offer(found, to, cost + extra + REROLE, "R", ROLES[initial], node)
        self.best = found
        self._insert()
        # Whatever follows a start or a system turn costs at most one deletion more after an assistant turn.
        limit = self.best[ASSISTANT][0] + DELETE if ASSISTANT in self.best else None
        if limit is not None:
            self.best = {place: x for place, x in self.best.items() if place in (USER, ASSISTANT) or x[0] <= limit}

    def _since(self, node: Edit) -> list[Edit]:
        """The edits from the last ones given out to ``node``."""
        found = []
        while node is not self.root:
            found.append(node)
            node = node.up[0]
        return found[::-1]

    def agreed(self) -> list[Edit]:
        """Edits that all cheapest audits begin with and that were not given out yet."""
        nodes = [node for _, node in self.best.values()]
        common = nodes[0]
        for node in nodes[1:]:
            x, y = _parting(common, node)
            common = x if x is y else x.up[0]
        found = self._since(common)
        # Ancestors before the common edit are never looked up again.
        for node in (self.root, *found):
            node.up = []
        self.root = common
        return found

    def rest(self) -> list[Edit]:
        """The remaining edits of the best audit, at the end of the conversation."""
        ends = [self.best[place] for place in (START, ASSISTANT) if place in self.best]
        cost, last = ends[0]
        for other, node in ends[1:]:
            if other < cost or other == cost and _before(node, last):
                cost, last = other, node
        return self._since(last)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of rows (conv_id, turn, role, text, fault) that are sorted by conversation and turn."""
    out: list[tuple] = []
    waiting: list[tuple] = []
    repair, conversation, commit_at, schema = None, None, FIRST_COMMIT, None

    def give(edits: list[Edit]) -> None:
        at = 0
        for edit in edits:
            if edit.letter == "I":
                out.append((conversation, "I", None, None, "", None, edit.role))
            else:
                turn, role, text, fault = waiting[at]
                out.append((conversation, edit.letter, turn, role, text, fault, edit.role))
                at += 1
        del waiting[:at]

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*out), schema.types)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, schema.names)

    for rows in batches:
        text = pa.string()
        kinds = [rows.schema.field(0).type, text, rows.schema.field(1).type, text, text, text, text]
        schema = pa.schema(list(zip(["conv_id", "edit", "turn", "role", "text", "fault", "repaired_role"], kinds)))
        for key, *row in zip(*[c.to_pylist() for c in rows.columns]):
            if repair is None or key != conversation:
                if repair:
                    give(repair.rest())
                repair, conversation, commit_at = Repair(), key, FIRST_COMMIT
            repair.turn(row[1], row[3])
            waiting.append(tuple(row))
            if len(waiting) >= commit_at:
                give(repair.agreed())
                commit_at = max(FIRST_COMMIT, 2 * len(waiting))
            if len(out) >= ROWS_OUT:
                yield batch()
    if repair:
        give(repair.rest())
    if out:
        yield batch()


def repaired(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row per turn or inserted turn, in order.

    Takes conv_id, turn, role and text; other columns are left out.  A conversation's
    turns are ordered by ``turn``, nulls first, then by role and text, and lie in one partition
    in the order of its audit.  ``fault`` is the first that applies: ``blank``, ``duplicate`` (role and text
    came before) or ``truncated`` (doesn't end a sentence); blank turns and duplicates are always deleted.
    ``repaired_role`` is null for deleted turns.  A null role or text is read as one space, and rows without a
    conv_id form one conversation.
    """
    kinds = {f.name: f.dataType.simpleString() for f in conversations.schema.fields}
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = conversations.select("conv_id", "turn", space("role"), space("text")).repartition("conv_id")
    # Numbering needs no further shuffle, as equal turns already share a partition.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.select("*", copy.alias("copy"), F.rtrim("text", F.lit(SPACES)).alias("end"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("copy") > 1, "duplicate")
    fault = fault.when(~F.substring("end", -1, 1).isin(".", "!", "?"), "truncated")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    return rows.mapInArrow(_repaired, EDITS.format(key=kinds["conv_id"], turn=kinds["turn"]))


class Audit:
    """What one conversation needed, added up edit by edit."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns = self.illegal = self.cost = 0
        self.least = self.last = self.role = None
        self.letters, self.sha = [], hashlib.sha256()
        self.empty = True

    def add(self, letter: str, turn: int | None, role: str | None, text: str, fault: str | None, new_role: str | None) -> None:
        self.letters.append(letter)
        self.cost += COSTS[letter] + (TRUNCATED if fault == "truncated" and letter != "D" else 0)
        if letter != "I":
            if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = role
            if turn is not None and turn != self.last:
                self.turns += 1
                self.last = turn
                self.least = turn if self.least is None else self.least
            if fault:
                self.faults[fault] += 1
        if letter != "D":
            self.sha.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.least + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.sha.hexdigest()


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, conversation, schema = None, None, None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)

    for edits in batches:
        kinds = [edits.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
        schema = pa.schema(list(zip([c.split()[0] for c in AUDITS.split(", ")], kinds)))
        done = []
        for key, *edit in zip(*[c.to_pylist() for c in edits.columns]):
            if audit is None or key != conversation:
                if audit:
                    done.append((conversation, *audit.row()))
                audit, conversation = Audit(), key
            audit.add(*edit)
        if done:
            yield batch(done)
    if audit:
        yield batch([(conversation, *audit.row())])


def audits(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repaired``, which must still be in its order.

    ``gaps`` are turn numbers missing between the first and the last, the three faults are
    counted, ``illegal`` counts neighbouring turns whose speakers can't follow each other, and
    ``repaired_sha256`` is the hash of the repaired turns as lines ``role:text``.
    """
    return edits.mapInArrow(_audited, AUDITS.format(key=edits.schema["conv_id"].dataType.simpleString()))
