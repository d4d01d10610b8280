"""The filter audit against applying every order of filters to every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from headway.llm import filteraudit

DOCS = "doc_id long, source string, text string, mask int"


def fails(docs: list[tuple]) -> list[set[str]]:
    out = []
    for key, _, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A"} if len(words) < 200 else set()
        found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        found |= {"D"} if re.search("[#$%&*|]", text) else set()
        earlier = lambda other: other is not None and (key is None or other < key)
        found |= {"E"} if any(earlier(d[0]) and (d[2] or "") == text for d in docs) else set()
        out.append(found)
    return out


def plainly(docs: list[tuple], labels: dict) -> dict:
    failed, out = fails(docs), {}
    for part in {d[1] or "" for d in docs}:
        rows = [(labels.get(d[0], (0, 0)), f) for d, f in zip(docs, failed) if (d[1] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                every = sum(letter in r[1] for r in rows)
                out[part, "".join(order), step] = [len(left), len(gone), every - len(gone), sum(r[1] == {letter} for r in rows),
                                                   sum(r[0][0] == 1 for r in gone), sum(r[0][1] == 1 for r in gone)]
        for letter in "ABCDE":
            mine = [k for k in out if k[0] == part and k[1][k[2] - 1] == letter]
            total = sum(out[k][1] for k in mine)
            for k in mine:
                out[k].append(total)
    return out


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(3)
    # Made-up texts of odd letters and signs, repeated, null and empty ones among them.
    words = ["ab", "Cd", "EF", "g$", "#", "héé", "x"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words[rng.choice([0, 7]):], k=rng.choice([3, 150, 199, 200, 201, 400]))) for _ in range(40)]
    texts += [None, "", " \n", " ".join(f"u{i}" for i in range(250))]
    docs = [(rng.choice([i, i, i, 5, None]), rng.choice(["a", "b", "", None]), rng.choice(texts), 1) for i in range(150)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    found = filteraudit.removals(
        filteraudit.failed_masks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE"
    ).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == plainly(docs, {k: (q, t) for k, q, t in labels})
    assert len(found) == 3 * 120 * 5


def test_audit_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert filteraudit.removals(filteraudit.failed_masks(docs, labels), "ABCDE").count() == 0


def test_every_order_removes_a_mask_exactly_once():
    for mask in range(1, 16):
        ranks = [r for m, _, a, b in filteraudit.removal_intervals(4) if m == mask for r in range(a, b)]
        assert sorted(ranks) == list(range(24))
