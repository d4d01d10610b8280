"""Operators that look at each text by itself, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from headway.llm import fingerprints, language, mixing, personal, pieces, quality, tokencounts

DOCS = "doc_id long, text string, lang string, source string, `row` string, votes int"
WORDS = "the river runs past old mills and carries boats to a quiet harbour where people trade cloth".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


@pytest.fixture()
def docs(spark):
    texts = [prose(1, 80), prose(1, 80), "", None, "x", "a b a b a b a b a b a b", " \n\n\t", prose(2, 5000), "é漢字😀 ▁ \x00"]
    return spark.createDataFrame([(i, t, "en", None, "r", 1) for i, t in enumerate(texts)] + [(None, "null id", None, "s", None, None)], DOCS)


def repeated_words(words: list[str]) -> int:
    seen = Counter(zip(*[words[i:] for i in range(5)]))
    return len({i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)})


def test_quality_measures_match_plain_python(spark, docs):
    for row in quality.judged(docs).collect():
        text = row["row"]["text"] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == repeated_words(words)
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_keeps_columns_and_takes_an_empty_table(spark, docs):
    assert quality.good_documents(spark, docs).schema == docs.schema
    assert quality.good_documents(spark, docs.limit(0)).count() == 0


def test_numbers_in_a_clean_short_text_do_not_count_against_it(spark):
    # The phone and card numbers are made up.
    texts = ["Please call the harbour office on 5550100123 or pay by card 4111111111111111 today.",
             "Please call the harbour office on #=/~^_#=/~^_ or pay by card ~~^^__==//~~^^__ today."]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    rule = list(quality.RULES).index("letters")
    found = {r["row"]["doc_id"]: r for r in quality.judged(docs).collect()}
    assert [found[i].votes[rule] for i in range(2)] == [0, -1] and found[0].kept


def plain_fit(patterns: dict, rounds: int) -> tuple:
    """Expectation-maximisation over counted votes, and each pattern's probability of being good."""
    share, good, bad = quality.GUESS[0], *([list(g) for _ in range(3)] for g in quality.GUESS[1:])

    def p(votes):
        odds = share / (1 - share) * math.prod(good[k][v + 1] / bad[k][v + 1] for k, v in enumerate(votes))
        return odds / (1 + odds)

    for _ in range(rounds):
        known = {v: p(v) for v in patterns}
        weights = ({v: n * known[v] for v, n in patterns.items()}, {v: n * (1 - known[v]) for v, n in patterns.items()})
        prior = quality.GUESS_TEXTS
        good, bad = ([[(sum(x for v, x in w.items() if v[k] == vote - 1) + prior * g) / (sum(w.values()) + prior) for vote, g in enumerate(guess)]
                      for k in range(3)] for w, guess in zip(weights, quality.GUESS[1:]))
        share = (sum(weights[0].values()) + prior * quality.GUESS[0]) / (sum(patterns.values()) + prior)
    return share, good, bad, p


def test_the_model_overrules_votes_in_both_directions(spark):
    # Two rules agree on bad texts; the third often votes against texts that the others find good.
    patterns = {(1, 1, 1): 700, (1, 1, -1): 90, (1, 1, 0): 10, (-1, -1, 1): 80, (-1, 0, 1): 30, (0, -1, 1): 30, (0, 0, 1): 4}
    rows = spark.createDataFrame([(list(v),) for v, n in patterns.items() for _ in range(n)], "votes array<byte>")
    fitted = quality.fit(rows, "votes", 3)
    share, good, bad, p = plain_fit(patterns, quality.ROUNDS)
    assert fitted.good == pytest.approx(share)
    assert np.allclose(fitted.if_good, good) and np.allclose(fitted.if_bad, bad)
    judged = rows.distinct().withColumn("p", quality.probability(F.col("votes"), *quality._literals(fitted)))
    found = {tuple(r.votes): r.p for r in judged.collect()}
    assert all(found[v] == pytest.approx(p(v)) for v in patterns)
    assert found[1, 1, -1] > 0.5 > found[0, 0, 1]


def test_votes_separate_labelled_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = quality.document_quality(spark, sf01).join(labels, "doc_id").where("not base_failed").collect()
    right = sum(r.kept == (r.quality == 1) for r in rows)
    assert right >= 0.95 * len(rows)


def test_formats_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("ab1.@-_+ 25") for _ in range(rng.randint(0, 30)))
        assert [s[1:] for s in personal.formatted(text) if s[0] == 0] == [m.span() for m in email.finditer(text)]


def test_contexts_find_identifiers_of_no_known_format(spark):
    # Customer numbers and cards here are made up.
    known = [(i, f"{prose(i, 5)} member card 41111111111111{d:02d} thanks", None, None, None, None)
             for i, d in enumerate(d for d in range(100) if personal._passes_luhn(f"41111111111111{d:02d}"))]
    unseen = (999, "member card ZX-99-1234 thanks", None, None, None, None)
    docs = spark.createDataFrame([*known, unseen], DOCS)
    assert len(known) == 10
    contexts = {r.context: r.kind for r in personal.learned_contexts(docs, least=5).collect()}
    assert contexts["member card"] == "card"
    base, more = personal.spans_of(unseen[1], contexts)
    assert personal.redacted(unseen[1], base + more) == "member card <CARD> thanks"


def test_a_context_finds_whole_runs_of_digit_groups():
    # All numbers are made up.
    for number, masked in [("555 123 4567", "<PHONE>"), ("123 45 6789", "<PHONE>"), ("(555) 123-4567", "(<PHONE>"), ("AB-99-1234", "<PHONE>")]:
        text = f"my phone: {number}, thanks"
        base, more = personal.spans_of(text, {"phone:": "phone"})
        assert personal.redacted(text, base + more) == f"my phone: {masked}, thanks"


def test_an_unrelated_source_does_not_remove_a_context(spark):
    # Addresses and the account name are made up.
    mails = [f"write to: user{i}@example.org" for i in range(12)] + ["write to: agent-0077"]
    others = [" ".join(f"w{i}x{k} p{i}q{k}@example.com" for k in range(100)) for i in range(80)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(mails + others)], DOCS)
    clean = {r.doc_id: r.text for r in personal.without_personal_data(docs).collect()}
    assert clean[12] == "write to: <EMAIL>"


def test_a_sure_context_finds_names_and_short_ids(spark):
    # Addresses, names and ids are made up.
    logins = [f"my login: user{i}@example.org thanks" for i in range(60)]
    unseen = ["my login: jsmith thanks", "my login: (A7K2), thanks", "Login: Żółw"]
    clean = ["my login: today", *["come today or write to jane at noon"] * 5, *[f"write to: w{i}@example.org" for i in range(20)],
             *[f"write to: {w} soon" for w in WORDS], "", None]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(logins + unseen + clean)]
    masked = {r.doc_id: r.text for r in personal.without_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [masked[60 + i] for i in range(3)] == ["my login: <EMAIL> thanks", "my login: (<EMAIL>), thanks", "Login: <EMAIL>"]
    for i, t, *_ in rows[63:]:
        assert masked[i] == (t if t is None else re.sub(r"w\d+@example.org", "<EMAIL>", t))


def test_masking_keeps_other_columns(spark, docs):
    clean = personal.without_personal_data(docs)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))


def test_repetitions_follow_the_weights(spark):
    rows = [(i, f"text {i:05d}", None, "big" if i % 10 else None, None, None) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    counts = Counter(r.source for r in mixing.mixed(docs, {"big": 1.0}, total=2.0).collect())
    assert set(counts) == {"big"} and abs(counts["big"] - 12000) < 5 * math.sqrt(12000)
    evenly = Counter(r.source for r in mixing.mixed(docs, temperature=0.0).collect())
    assert all(abs(n - 3000) < 6 * math.sqrt(3000 * 5) for n in evenly.values()) and len(evenly) == 2
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_number_of_copies_is_poisson(spark):
    docs = spark.createDataFrame([(i, "abc", None, "s", None, None) for i in range(20000)], DOCS)
    copies = Counter(Counter(r.doc_id for r in mixing.mixed(docs, total=1.5).select("doc_id").collect()).values())
    for k in range(1, 5):
        expected = 20000 * math.exp(-1.5) * 1.5**k / math.factorial(k)
        assert abs(copies[k] - expected) < 5 * math.sqrt(expected)


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_pieces_equal_the_models_own(model):
    with open(model, "rb") as f:
        own = pieces.Pieces(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(5)
    for k in range(3000):
        text = "".join(rng.choice(" aetn\n\té漢😀=-.0AB") for _ in range(rng.randint(0, 60)))
        text = text if k % 10 else rng.choice(["=", "ab", " ", "the", "ing"]) * rng.randint(1, 300)
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text)
        if text:
            assert list(own.stream("▁" + text.replace(" ", "▁"))) == library.encode(text)


def test_pieces_give_back_every_text(spark, docs, model):
    ids = pieces.encoded(docs, model)
    back = {r.doc_id: r.text for r in pieces.decoded(ids, model).collect()}
    assert back == {r.doc_id: r.text for r in docs.collect()}


def test_language_of_held_out_documents(spark, sf01):
    lang = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf01).where("held_out").join(lang, "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_language_of_odd_texts(spark, docs):
    found = {r["row"]["doc_id"]: r for r in language.predict(docs, language.fit(docs)).collect()}
    assert [found[i].lang_pred for i in (2, 3, 6)] == ["und"] * 3 and found[0].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.predict(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_section_counts_add_up(spark, docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.RANKS_FILE)
    for r in tokencounts.section_tokens(docs, ranks).collect():
        assert sum(s.n_tokens for s in r.sections) == r.n_tokens
        assert (r.sections[-1].end if r.sections else 0) == len(r["row"]["text"] or "")


def test_crossing_tokens_count_where_they_start():
    starts, ends = np.array([0, 3, 6]), np.array([3, 6, 9])
    tokens, crossing = tokencounts.attributed(starts, ends, np.array([0, 4]))
    assert tokens.tolist() == [2, 1] and crossing == 1


def test_splices_and_fingerprints(spark, docs):
    found = fingerprints.beside_next(docs).collect()
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0), reverse=True)
    texts = [r.text or "" for r in order]
    expected = {r.doc_id: fingerprints.spliced(a, b) for r, a, b in zip(order, texts, texts[1:] + texts[:1])}
    assert len(found) == len(order)
    for r in found:
        assert r.edited_sha256 == hashlib.sha256(expected[r.doc_id].encode()).hexdigest()
    by_id = {r.doc_id: r for r in found}
    assert by_id[0].fingerprint == by_id[1].fingerprint and by_id[1].near_next == 1.0
    assert fingerprints.beside_next(docs.limit(0)).count() == 0


def test_fingerprints_do_not_depend_on_neighbours():
    texts = [prose(i, 50 * i) for i in range(12)]
    assert fingerprints.fingerprints(texts) == [fingerprints.fingerprints([t])[0] for t in texts]
    assert fingerprints.likeness(*fingerprints.fingerprints([texts[9], texts[9] + " and more"])) > 0.8
