"""Operators that compare texts or records with each other, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headway.llm import groups, neardup, passages, personal, warc
from headway.llm.groups import buckets, components, grouped, overlap, shareable
from headway.llm.textarrays import Words, mix
from headway.session import shared_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ra", "ven", "dol", "shi", "pu", "gan", "t", "wex")]
DOCS = "doc_id long, text string, `group` string, place int"


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def similarity(a: str, b: str) -> float:
    x, y = (Counter(zip(*[t.split()[i:] for i in range(5)])) for t in (a, b))
    shared = sum((x & y).values())
    return shared / (sum(x.values()) + sum(y.values()) - shared)


def test_groups_equal_brute_force(spark):
    rng, texts = random.Random(7), []
    for _ in range(12):
        text = prose(rng, 120)
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = "edited"
    leader = list(range(len(texts)))
    find = lambda i: i if leader[i] == i else find(leader[i])
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or similarity(texts[i], texts[j]) >= 0.8:
                leader[find(i)] = find(j)
    docs = spark.createDataFrame([(i, t, "g", 0) for i, t in enumerate(texts)], DOCS)
    group = {r["row"]["doc_id"]: r.group for r in neardup.with_groups(docs).collect()}
    pairs = {(find(i), group[i]) for i in group}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    kept = neardup.without_near_copies(docs)
    assert kept.schema == docs.schema and kept.count() == len({find(i) for i in leader})


def test_odd_texts_form_groups_of_exact_copies(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "one two"), (5, "one two"), (None, "one two"), (6, "other")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    assert sorted(r.doc_id for r in neardup.without_near_copies(docs).collect()) == [1, 3, 5, 6]
    assert neardup.with_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_a_shared_passage_is_found_in_both_texts(spark):
    rng = random.Random(11)
    shared = [prose(rng, 70) for _ in range(8)]
    texts = [prose(rng, 90) + shared[i % 8] + prose(rng, 40) for i in range(16)] + [prose(rng, 200) for _ in range(5)]
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)] + [(98, None, "", 0), (99, "", "", 0)], DOCS)
    found = {r["row"]["doc_id"]: r for r in passages.with_repeats(docs).collect()}
    assert {i for i, r in found.items() if r.repeats} == set(range(16))
    for i in range(16):
        text, passage = " ".join(texts[i]), " ".join(shared[i % 8])
        assert all(text[r.start : r.end].strip() in text and r.end > text.index(passage) for r in found[i].repeats)
    stays = Counter(r.group for f in found.values() for r in f.repeats or () if r.stays)
    assert set(stays.values()) == {1}


def test_passages_of_little_over_fifty_words_are_found_and_short_phrases_are_not(spark):
    rng = random.Random(5)
    shared = [prose(rng, 51) for _ in range(600)]
    phrase = prose(rng, 14)
    texts = [prose(rng, 60) + shared[i % 600] + prose(rng, 60) for i in range(1200)]
    texts += [prose(rng, 80) + phrase + prose(rng, 80) for _ in range(20)]
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)], DOCS)
    found = {r["row"]["doc_id"]: r for r in passages.with_repeats(docs).collect()}
    assert [i for i, r in found.items() if bool(r.repeats) != (i < 1200)] == []
    assert all(len(found[i].passages) == 1 for i in range(1200))


def test_paragraphs_that_meet_no_other_are_not_stored(spark):
    rng, shared = random.Random(11), Path(shared_dir(spark).removeprefix("file:"))
    texts = [" ".join(prose(rng, 400)) for _ in range(1500)]
    before = set(shared.iterdir())
    assert passages.repeated_paragraphs(spark.createDataFrame([(t,) for t in texts], "text string")).count() == 0
    stored = sum(f.stat().st_size for d in set(shared.iterdir()) - before for f in d.rglob("*.parquet"))
    assert stored < sum(map(len, texts)) / 5


@pytest.mark.parametrize("work, most", [
    (neardup._signed, 80_000_000),
    (lambda batches: passages._cut(batches, 0.8), 80_000_000),
    (personal._sightings, 1_000_000),
], ids=["signatures", "paragraphs", "contexts"])
def test_memory_does_not_grow_with_a_batch(work, most):
    text = " ".join(prose(random.Random(3), 2000))
    batch = pa.table({"text": [f"{i} {text}" for i in range(400)]}).to_batches()[0]
    if work is not personal._sightings:
        ids = pa.array(range(batch.num_rows))
        batch = pa.RecordBatch.from_arrays([ids, ids, batch.column(0)], ["id", "text_id", "text"])
    tracemalloc.start()
    for _ in work(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < most


def test_similar_paragraphs_share_a_key():
    rng, met = random.Random(9), 0
    for _ in range(1000):
        # Eight of ten shingles are common to both.
        text = prose(rng, 13)
        pair = pa.array([" ".join(text), " ".join([*text[:-1], "edited"])])
        words = Words(pair)
        keys = [mix(words.windows() ^ order) for order in passages._ORDERS]
        met += any(k[:9].min() == k[13:22].min() for k in keys)
    assert met >= 990


def test_a_bucket_of_two_is_compared_when_two_tasks_share_it(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        items = spark.createDataFrame([(i, [i // 2]) for i in range(8)], "id long, bands array<long>")
        shingles = lambda ids: ids.select("id", F.expr("cast(concat('abc', cast(id div 2 as string)) as binary)").alias("shingles"))
        assert buckets(items).where("a != b").count() < 4
        assert {r.id: r.component for r in grouped(items, shingles, 0.8).collect()} == {i: i // 2 * 2 for i in range(8)}
    finally:
        spark.conf.unset(setting)


@pytest.fixture()
def archived(spark, scratch):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20, "short", "", None, "x" * 100]
    rows = [(7, "http://a/ b", html[0]), (3, "http://a", html[0]), (9, None, html[0]), (1, "u", html[1]), (2, "u", html[1]),
            (4, "u", html[2]), (5, "u", html[3]), (6, "u", html[4]), (6, "u", html[4]), (None, "u", html[4])]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archives")
    return rows, f"{scratch}/archives"


def test_archives_give_back_every_payload(spark, archived):
    rows, path = archived
    found = warc.captures(warc.read_records(spark, path)).collect()
    assert len(found) == len(rows) and all(r.request and r.metadata for r in found)
    payloads = {hashlib.sha256((h or "").encode()).hexdigest(): (h or "").encode() for _, _, h in rows}
    for r in found:
        assert r.response.kind == "revisit" or bytes(r.response.payload) == payloads[r.response.digest]
    kinds = Counter((r.metadata["page-id"], r.response.kind) for r in found)
    assert kinds == Counter({("3", "response"): 1, ("7", "revisit"): 1, ("9", "revisit"): 1, ("1", "response"): 1, ("2", "response"): 1,
                             ("4", "response"): 1, ("5", "response"): 1, ("6", "response"): 1, ("6", "revisit"): 1, ("", "revisit"): 1})


def test_the_bound_on_common_shingles_is_never_too_low(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 32, 200, np.uint32)
    rows = [np.sort(np.append(rng.choice(base, 150), rng.integers(0, 1 << 32, 20 * (i % 4), np.uint32))) for i in range(12)]
    table = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(rows)], "id long, shingles binary")
    found = {r.id: r for r in shareable(table).collect()}
    for i, x in enumerate(rows):
        assert found[i].size == len(x) and found[i].open == sum(found[i].parts)
        for j in range(i):
            most = sum(map(min, found[i].parts, found[j].parts))
            assert overlap(x, rows[j]) <= most / (len(x) + len(rows[j]) - most)


def test_components_of_chains_stars_and_late_links(spark):
    rng = random.Random(9)
    ids = rng.sample(range(-(10**9), 10**9), 3000)
    chain = list(zip(ids[:1000], ids[1:1000]))
    star = [(ids[1000], x) for x in ids[1001:2000]] + [(x, x) for x in ids[1001:1010]]
    pairs = [tuple(rng.sample(ids[2000:], 2)) for _ in range(900)]
    late = [(ids[5], ids[1500]), (ids[2000], ids[7]), (10**9 + 1, 10**9 + 2)]
    frame = lambda rows: spark.createDataFrame(rows, "a long, b long")

    def plainly(links):
        root = {x: x for link in links for x in link}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in links:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {x: find(x) for x in root}

    first = groups.components(frame(chain + star + pairs))
    assert {r.id: r.component for r in first.collect()} == plainly(chain + star + pairs)
    assert {r.id: r.component for r in groups.joined(first, frame(late)).collect()} == plainly(chain + star + pairs + late)
