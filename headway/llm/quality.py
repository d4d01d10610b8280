"""Quality of texts by weak supervision: rules vote, and a model weighs their votes.

Each rule looks at one measure of a text and votes for keeping it (1), against
it (-1) or abstains (0).  Expectation-maximisation then estimates, without any
labels, how often each rule votes in each way on good and on bad texts, and from
that each text's probability of being good.  So a vote against a text counts for little
if its rule is seldom borne out by others, and abstaining where good texts
get a vote counts against it.  A text goes if it fails a fixed minimum or if that probability is
below one half; the model learns from the texts that pass the minimum.

Only DataFrame expressions run on the executors.  The model is fitted to the
counts of vote combinations, of which there are at most 3 to the power of the
number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import documents_table, written

WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
ROUNDS = 25

# For each rule: a measure, then the condition for a good and for a bad vote.
RULES: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    "length": ("n_words", lambda x: x >= 50, lambda x: x < 10),
    "symbols": ("n_symbols / greatest(n_words, 1)", lambda x: x < 0.05, lambda x: x > 0.2),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", lambda x: x < 0.05, lambda x: x > 0.2),
    # Digits never speak for a text, but a phone number or a key doesn't speak against it.
    "letters": ("greatest(n_letters, least(n_letters + n_digits, 0.9 * word_chars)) / greatest(word_chars, 1)", lambda x: x > 0.93, lambda x: x < 0.85),
    "lines": ("n_dup_lines / greatest(n_lines, 1)", lambda x: x < 0.1, lambda x: x > 0.5),
    "word_length": ("word_chars / greatest(n_words, 1)", lambda x: x.between(3, 9), lambda x: (x < 2.5) | (x > 12)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", lambda x: x < 0.1, lambda x: x > 0.3),
    "sentences": ("n_stops / greatest(n_words, 1)", lambda x: x > 0.02, lambda x: x < 0.002),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``windows`` has a hash for each first word."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(p: Column) -> Column:
        twin = lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(p, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["i"]))

    def length(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(WINDOW_WORDS), x - F.coalesce(F.get(at, i - 1), F.lit(-WINDOW_WORDS))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    return _let(_let(placed, repeated), length)


def measured(docs: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` as they are, inside a struct ``row``, and the measures of ``text``.

    A null or empty text has zeros.  The struct lets any column name through,
    also one that a measure has.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    df = docs.select(row, whole.alias("text"), F.array_remove(F.split(whole, WORD_BREAK), "").alias("words"))
    words = F.col("words")
    window = lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW_WORDS)])
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    only = lambda kind: F.char_length(F.regexp_replace("text", f"[^{kind}]+", "")).cast("long")
    df = df.select(
        "row",
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        only(r"#*$%&|<>").alias("n_symbols"),
        only(r"\p{Lu}").alias("n_capitals"),
        only(r"\p{L}").alias("n_letters"),
        only(r"\p{Nd}").alias("n_digits"),
        only(r".!?。").alias("n_stops"),
        lines.alias("lines"),
        F.transform(F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))), window).alias("windows"),
    )
    all_new = F.size(F.array_distinct("windows")) == F.size("windows")
    return df.select(
        "row", "n_words", "word_chars", "n_symbols", "n_capitals", "n_letters", "n_digits", "n_stops",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(all_new, 0).otherwise(_covered(F.col("windows"))).cast("long").alias("n_repeat_words"),
    )


def vote(measure: str, good: Callable[[Column], Column], bad: Callable[[Column], Column]) -> Column:
    value = F.expr(measure)
    return F.when(good(value), 1).when(bad(value), -1).otherwise(0).cast("byte")


@dataclass(frozen=True)
class Weights:
    """What a fitted model knows: the share of good texts, and for each rule how often
    it votes -1, 0 and 1 on good texts and on bad ones."""

    good: float
    if_good: tuple[tuple[float, ...], ...]
    if_bad: tuple[tuple[float, ...], ...]


# The first guess, worth as much as this many texts: most texts are good, and rules seldom speak against those.
GUESS_TEXTS = 10.0
GUESS = (0.8, (0.01, 0.09, 0.9), (0.2, 0.3, 0.5))


def probability(votes: Column, good: Column, if_good: Column, if_bad: Column) -> Column:
    """The probability that a text with these ``votes`` is good; all but ``good`` are arrays in the rules' order."""
    weight = lambda v, k: F.log(if_good[k][v + 1] / if_bad[k][v + 1])
    return 1 / (1 + F.exp(-F.aggregate(F.transform(votes, weight), F.log(good / (1 - good)), lambda x, y: x + y)))


def _literals(w: Weights) -> tuple[Column, Column, Column]:
    numbers = lambda rows: F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in rows])
    return F.lit(w.good), numbers(w.if_good), numbers(w.if_bad)


def fit(judgements: DataFrame, votes: str, rules: int, rounds: int = ROUNDS) -> Weights:
    """Estimate how ``rules`` rules vote on good and bad texts from how their ``votes`` agree.

    The first guess only says which kind of text is the good one: it counts as
    ``GUESS_TEXTS`` texts, whatever the size of the corpus.  Without rows it is returned.
    """
    start = Weights(GUESS[0], (GUESS[1],) * rules, (GUESS[2],) * rules)
    state = lambda good, a, b: F.struct(good.alias("good"), a.alias("a"), b.alias("b"))
    add = lambda xs: F.aggregate(xs, F.lit(0.0), lambda x, y: x + y)
    patterns = judgements.groupBy(F.col(votes).alias("votes")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    patterns = patterns.agg(F.collect_list(F.struct("votes", "n")).alias("p")).where(F.size("p") > 0)

    def next_guess(now: Column, _: Column) -> Column:
        p = lambda x: probability(x["votes"], now["good"], now["a"], now["b"])
        weighed = F.transform("p", lambda x: F.struct(x["votes"].alias("v"), x["n"].alias("n"), (x["n"] * p(x)).alias("good")))

        def estimate(w: Column) -> Column:
            each = F.sequence(F.lit(0), F.lit(rules - 1))

            def shares(weight: Callable[[Column], Column], guess: tuple[float, ...]) -> Column:
                size = add(F.transform(w, weight)) + GUESS_TEXTS
                part = lambda k, vote: add(F.transform(w, lambda x: F.when(x["v"][k] == vote, weight(x)).otherwise(0.0)))
                return F.transform(each, lambda k: F.array(*[(part(k, v - 1) + GUESS_TEXTS * g) / size for v, g in enumerate(guess)]))

            good, texts = add(F.transform(w, lambda x: x["good"])), add(F.transform(w, lambda x: x["n"]))
            share = (good + GUESS_TEXTS * GUESS[0]) / (texts + GUESS_TEXTS)
            return state(share, shares(lambda x: x["good"], GUESS[1]), shares(lambda x: x["n"] - x["good"], GUESS[2]))

        return _let(weighed, estimate)

    last = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), state(*_literals(start)), next_guess)
    row = patterns.select(last.alias("w")).first()
    return Weights(row.w.good, tuple(map(tuple, row.w.a)), tuple(map(tuple, row.w.b))) if row else start


def judged(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Measures, votes and verdict of every text.

    Returns the struct ``row`` with the columns ``keep`` (all by default), the
    measures, the array ``votes`` in the order of ``RULES``, ``base_failed`` (under ten words,
    or over a fifth of them in repeated windows), ``p_good`` and ``kept``.  Each
    row is judged by itself, so repeated rows get equal verdicts; null and empty
    texts fail; an empty table gives an empty result.
    """
    df = measured(docs, text, docs.columns if keep is None else keep)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    votes = F.array(*[vote(*rule) for rule in RULES.values()])
    df = written(df.select("*", failed.alias("base_failed"), votes.alias("votes")), "quality")
    p = probability(F.col("votes"), *_literals(fit(df.where("not base_failed"), "votes", len(RULES))))
    return df.withColumn("p_good", p).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    return judged(docs).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Measures and verdict for every document of the stored table."""
    df = judged(documents_table(spark, tables_root), keep=["doc_id"])
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return df.select("row.doc_id", *first, "p_good", "votes")
