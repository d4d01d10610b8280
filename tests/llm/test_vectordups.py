"""Linked vectors against comparing all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from headway.llm import vectordups


def plainly(rows: list[tuple]) -> dict:
    """(n_links, component_id) of every key, by comparing all pairs; keys must differ."""
    usable = lambda v, label: label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = {key: set() for key, _, _ in rows}
    groups: dict = {}
    for key, v, label in rows:
        if usable(v, label):
            groups.setdefault((label, len(v)), []).append((key, v))
    for members in groups.values():
        x = np.array([v for _, v in members], float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        for i, j in zip(*np.nonzero(np.triu(x @ x.T >= 0.93, 1))):
            links[members[i][0]].add(members[j][0])
            links[members[j][0]].add(members[i][0])
    component = {}
    for key in sorted(links):
        stack = [key] if key not in component else []
        while stack:
            at = stack.pop()
            if at not in component:
                component[at] = key
                stack += links[at]
    return {key: (len(links[key]), component[key]) for key in links}


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Dense groups, chains around the threshold, copies, multiples and unusable rows."""
    rng = np.random.default_rng(1)
    rows = []

    def add(v, label=1):
        rows.append((len(rows), None if v is None else [None if x is None else float(np.float32(x)) for x in v], label))

    for size, noise in ((300, 0.06), (300, 0.1), (60, 0.25), (60, 0.3)):
        centre = rng.normal(size=24)
        for _ in range(size):
            add(centre + noise * rng.normal(size=24) * np.linalg.norm(centre) / 24**0.5, 1)
    for _ in range(400):
        v = rng.normal(size=24)
        add(v, int(rng.integers(3)))
        add(v + 0.35 * rng.normal(size=24), rows[-1][2])
    v = rng.normal(size=24)
    for k in (1, 1, 2, 0.5, -1):
        add(k * v, 7)
    for odd in (None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, list(v[:5]), list(v[:5]), list(v) + [0.0]):
        add(odd, 7)
    add(v, None)
    add(v, None)
    return rows


def test_links_equal_all_pairs(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").repartition(4)
    found = {r.vec_id: r for r in vectordups.linked_vectors(df).collect()}
    want = plainly(vectors)
    assert found.keys() == want.keys()
    ours, theirs = (sum(n for n in counts) for counts in ((r.n_links for r in found.values()), (n for n, _ in want.values())))
    assert 0.99 * theirs <= ours <= theirs
    assert all(found[k].n_links <= n for k, (n, _) in want.items())
    assert np.mean([(found[k].n_links, found[k].component_id) == x for k, x in want.items()]) > 0.98
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())


def test_partners_at_the_threshold_are_found(spark):
    """Recall on the hardest pairs, those with a cosine of just 0.93, over many cells."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(10_000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1)[:, None] * x
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = 0.9301
    both = np.concatenate([x, cosine * x + (1 - cosine**2) ** 0.5 * aside])
    df = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int, `row` int")
    assert vectordups.linked_vectors(df).where("n_links > 0").count() >= 0.98 * len(both)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectordups.linked_vectors(df).count() == 0
