"""The repair of conversations against trying every edit; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from headway.llm import conversations

ROWS = "conv_id long, turn long, role string, text string, audit string"
NAMES = {"u": "user", "a": "assistant"}


def in_order(rows: list[tuple]) -> list[tuple]:
    """(turn, role, text, fault) of one conversation."""
    rows = sorted([(t, *(" " if v is None else v for v in (r, x))) for _, t, r, x, _ in rows], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    out = []
    for i, (turn, role, text) in enumerate(rows):
        end = text.strip("\x20\t\n\x0b\x0c\r")
        seen = (role, text) in [r[1:] for r in rows[:i]]
        out.append((turn, role, text, "blank" if not end else "duplicate" if seen else None if end[-1] in ".!?" else "truncated"))
    return out


def cheapest(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Least (cost, audit, repaired lines), trying all edits at every turn and judging whole results."""
    legal = lambda roles: re.fullmatch("s?(ua)*u?", roles)

    @lru_cache(None)
    def best(i: int, roles: str, inserted: int) -> tuple | None:
        options = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ()))
        if i < len(rows):
            _, role, text, fault = rows[i]
            more = 3 if fault == "truncated" else 0
            options.append(step(best(i + 1, roles, 0), 4, "D", ()))
            if fault not in ("blank", "duplicate"):
                options.append(take(i + 1, roles, role[:1], more, "K", f"{role}:{text}", 0))
                options += [take(i + 1, roles, r, more + 3, "R", f"{NAMES[r]}:{text}", 0) for r in "ua"]
        if inserted < 3:
            options += [take(i, roles, r, 3, "I", f"{NAMES[r]}:", inserted + 1) for r in "ua"]
        return min((o for o in options if o), default=None)

    def step(after, cost, letter, lines):
        return after and (after[0] + cost, letter + after[1], lines + after[2])

    def take(i, roles, role, cost, letter, line, inserted):
        roles = roles + (role or "-")
        if not legal(roles):
            return None
        return step(best(i, roles, inserted), cost, letter, (line,))

    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(300):
        roles = rng.choice(["suauaua", "uauaua", "ssuuaau", "aaaa", "ususua", "uuuuuuu"])
        for turn, r in enumerate(roles[: rng.randint(1, 7)]):
            role = rng.choice([{"s": "system", "u": "user", "a": "assistant"}[r]] * 8 + ["tool", None, ""])
            text = rng.choice([f"Turn {turn}."] * 6 + ["Same!", "cut", "", None, " \n", "Ends? \n"])
            rows += [(conv or None, rng.choice([turn] * 9 + [None, turn + 3]), role, text, "x")] * rng.choice([1, 1, 1, 1, 2])
    found = conversations.audits(conversations.repaired(spark.createDataFrame(rows, ROWS))).collect()
    assert len(found) == 300
    for r in found:
        ours = in_order([x for x in rows if x[0] == r.conv_id])
        cost, audit, lines = cheapest(ours)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults = [x[3] for x in ours]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        turns = {x[0] for x in ours} - {None}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(ours, ours[1:]))


def test_a_long_conversation_is_given_out_as_it_is_decided(spark):
    rng = random.Random(2)
    repair, held, given = conversations.Repair(), 0, 0
    for turn in range(20_000):
        repair.turn("user" if turn % 2 == 0 else rng.choice(["assistant"] * 9 + ["user"]), rng.choice([None] * 8 + ["truncated", "blank"]))
        held += 1
        if held >= conversations.FIRST_COMMIT:
            edits = [e for e in repair.agreed() if e.letter != "I"]
            held, given = held - len(edits), given + len(edits)
            assert held < conversations.FIRST_COMMIT
    assert given + sum(e.letter != "I" for e in repair.rest()) == 20_000


def test_no_conversations(spark):
    assert conversations.audits(conversations.repaired(spark.createDataFrame([], ROWS))).count() == 0
