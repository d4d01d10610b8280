"""Near-duplicate vectors by an inverted multi-index over the halves of each vector.

Two small codebooks, one for each half, divide space into a grid of cells, and a
vector is stored in the cell of its nearest two codes.  To find a vector's
neighbours, the codes of both halves are walked in order of distance, and the cells they
form are visited until a partner at the threshold lies in a visited cell with the target recall.
Every vector met there is compared exactly.

Dense groups are never compared in pairs.  Vectors of one cell that lie within half the
threshold's angle of a centre are all linked with each other, so they continue as one
ball with a size.  Two balls are linked or apart as a whole unless their
distance lies within their radii of the threshold; only then are their vectors compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.groups import components
from headway.llm.storage import written

SAMPLE = 20_000
CELL = 400
MOST_CODES = 256
BLOCK = 1000
ROUNDS = 12
SLACK = 1e-7

BALLS = "grp string, ball long, vector binary, radius double, n long"
FOUND = "kind string, a long, b long, n long"


def _units(column: pa.Array, kind: type) -> np.ndarray:
    """Unit vectors, one in each row, from a binary column; shorter ones end in zeros."""
    values = column.to_pylist()
    longest = max(map(len, values))
    raw = np.frombuffer(b"".join(v.ljust(longest, b"\0") for v in values), kind).reshape(len(values), -1).astype(np.float64)
    raw /= np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


@dataclass(frozen=True)
class Grid:
    """Codes of both halves of a vector, and how much farther than its own a visited cell may be."""

    codes: tuple[np.ndarray, np.ndarray]
    reach: float

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        """For each half, squared distances to its codes beyond that to the nearest one."""
        # A vector longer than all sampled ones is placed by its beginning.
        length = sum(c.shape[1] for c in self.codes)
        x = np.pad(x[:, :length], ((0, 0), (0, max(length - x.shape[1], 0))))
        middle = self.codes[0].shape[1]
        found = []
        for half, codes in zip((x[:, :middle], x[:, middle:]), self.codes):
            far = (codes**2).sum(axis=1) - 2 * half @ codes.T
            found.append(far - far.min(axis=1, keepdims=True))
        return found

    def home(self, x: np.ndarray) -> np.ndarray:
        first, second = self.distances(x)
        return first.argmin(axis=1) * len(self.codes[1]) + second.argmin(axis=1)

    def visits(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` and the cells they visit: both sequences of codes are walked outwards."""
        first, second = self.distances(x)
        orders = first.argsort(axis=1), second.argsort(axis=1)
        near = [np.take_along_axis(d, o, axis=1) for d, o in zip((first, second), orders)]
        rows, cells = [], []
        for i in range(first.shape[1]):
            at = np.flatnonzero(near[0][:, i] <= reach)
            for j in range(second.shape[1]):
                at = at[near[0][at, i] + near[1][at, j] <= reach[at]]
                if not len(at):
                    break
                rows.append(at)
                cells.append(orders[0][at, i] * second.shape[1] + orders[1][at, j])
            if not j and not len(at):
                break
        return np.concatenate(rows), np.concatenate(cells)


def _codebook(x: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Lloyd's algorithm from distinct starting points."""
    start = np.unique(x, axis=0)
    book = start[rng.choice(len(start), min(codes, len(start)), replace=False)]
    for _ in range(ROUNDS):
        nearest = ((book**2).sum(axis=1) - 2 * x @ book.T).argmin(axis=1)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, x)
        count = np.bincount(nearest, minlength=len(book))[:, None]
        book = np.where(count > 0, sums / np.maximum(count, 1), book)
    return book


def fit_grid(x: np.ndarray, vectors: int, similarity: float, recall: float) -> Grid:
    """A grid for that many vectors, from the unit vectors ``x`` of a sample.

    Each sampled vector gets a made-up partner at exactly the threshold.  The reach is
    the least at which one of the two visits the other's cell with the target recall.
    """
    rng = np.random.default_rng(0)
    codes = int(np.clip(round((vectors / CELL) ** 0.5), 1, MOST_CODES))
    middle = (x.shape[1] + 1) // 2
    grid = Grid(tuple(_codebook(half, codes, rng) for half in (x[:, :middle], x[:, middle:])), 0.0)
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = similarity * x + (1 - similarity**2) ** 0.5 * aside

    def excess(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        i, j = np.divmod(grid.home(b), len(grid.codes[1]))
        first, second = grid.distances(a)
        each = np.arange(len(a))
        return first[each, i] + second[each, j]

    needed = np.minimum(excess(x, partner), excess(partner, x))
    return Grid(grid.codes, float(np.quantile(needed, recall)) + 1e-9)


def _runs(batches: Iterator[pa.RecordBatch], keys: int, most: int) -> Iterator[pa.RecordBatch]:
    """Runs of sorted rows that agree in the first ``keys`` columns, in blocks of at most ``most`` rows."""
    waiting, key = [], None
    for batch in batches:
        values = list(zip(*[batch.column(i).to_pylist() for i in range(keys)]))
        start = 0
        for i, value in enumerate(values):
            if value != key or sum(b.num_rows for b in waiting) + i - start >= most:
                if i > start:
                    waiting.append(batch.slice(start, i - start))
                if waiting:
                    yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, key, start = [], value, i
        if len(values) > start:
            waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def _gather(kind: type, half: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From balls (grp, cell, ball, vector, radius, n) of one cell, larger balls of radius up to ``half``.

    Every ball comes back with ``into``, the ball that took it in; that one has its new size.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, 2, BLOCK):
            ball, radius, n = (block.column(i).to_numpy().copy() for i in (2, 4, 5))
            vectors, x = block.column(3).to_pylist(), _units(block.column(3), kind)
            fits = _angle(x @ x.T) + radius[None, :] + SLACK <= half
            np.fill_diagonal(fits, True)
            into, size = np.arange(len(x)), fits.sum(axis=1)
            while size.max(initial=0) > 1:
                top = size.argmax()
                members = np.flatnonzero(fits[top])
                centre = (n[members, None] * x[members]).sum(axis=0)
                centre = (centre / max(np.linalg.norm(centre), 1e-12)).astype(kind)
                # Measured from the centre as it is stored, rounded.
                exact = centre / max(np.linalg.norm(centre.astype(np.float64)), 1e-12)
                around = [(_angle(x[members] @ c) + radius[members]).max() + SLACK for c in (exact, x[top])]
                if around[0] < around[1]:
                    vectors[top] = centre.tobytes()
                radius[top] = min(around)
                n[top] = n[members].sum()
                into[members] = top
                size -= fits[:, members].sum(axis=1)
                fits[members], fits[:, members] = False, False
                size[members] = 0
            columns = [block.column(0), pa.array(ball), pa.array(vectors, pa.binary()), pa.array(radius), pa.array(n), pa.array(ball[into])]
            yield pa.RecordBatch.from_arrays(columns, ["grp", "ball", "vector", "radius", "n", "into"])

    return gather


def _placed(grid: Grid, kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to balls their cell."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, batches):
            cell = pa.array(grid.home(_units(rows.column(2), kind)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([rows.column(0), cell, *rows.columns[1:]], ["grp", "cell", "ball", "vector", "radius", "n"])

    return place


def _visiting(grid: Grid, kind: type, half: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to balls their cell and the cells that they visit; balls of many vectors reach farther."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, batches):
            x, radius = _units(rows.column(2), kind), rows.column(3).to_numpy()
            who, cells = grid.visits(x, grid.reach * (1 + radius / half) ** 2)
            order = np.argsort(who, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(who, minlength=len(x)))).astype(np.int32)
            visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(cells[order].astype(np.int32)))
            home = pa.array(grid.home(x).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*rows.columns, home, visits], ["grp", "ball", "vector", "radius", "n", "home", "visits"])

    return visit


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the links between ``a`` and ``b`` connect: each id with its smallest one."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[: len(a)], at[len(a) :], np.arange(len(ids))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            break
        label = new
    far = np.flatnonzero(label != np.arange(len(ids)))
    return ids[label[far]], ids[far]


def _rows(kind: str, a: np.ndarray, b: np.ndarray | None = None, n: np.ndarray | None = None) -> pa.RecordBatch:
    column = lambda x: pa.nulls(len(a), pa.int64()) if x is None else pa.array(x.astype(np.int64))
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(a), pa.string()), column(a), column(b), column(n)], ["kind", "a", "b", "n"])


def _search(kind: type, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the visitors of a cell with the balls at home in it.

    Gives rows ``count`` (each vector of ball a has n more links), ``link`` (a and b are
    connected) and ``open`` (the vectors of a and b must be compared).
    """
    limit = float(np.arccos(similarity))

    def compare(home: tuple, ball: np.ndarray, x: np.ndarray, radius: np.ndarray, n: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        balls, xs, radii, ns, visits = home
        cosine = x @ xs.T
        both = radius[:, None] + radii[None, :]
        single = both == 0
        i, j = np.nonzero(np.where(single, cosine >= similarity, _angle(cosine) - both <= limit + SLACK))
        # Two balls that visit each other are compared only once.
        mutual = np.isin(j * 2**32 + at[i], visits)
        once = ~mutual | (ball[i] < balls[j])
        i, j = i[once], j[once]
        sure = single[i, j] | (_angle(cosine[i, j]) + both[i, j] <= limit - SLACK)
        yield _rows("open", ball[i[~sure]], balls[j[~sure]])
        i, j = i[sure], j[sure]
        if len(i):
            yield _rows("link", *_spanning(ball[i], balls[j]))
            for ids, own, other in ((ball, i, ns[j]), (balls, j, n[i])):
                more = np.bincount(own, weights=other, minlength=len(ids))
                yield _rows("count", ids[more > 0], n=more[more > 0])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, home = None, None
        for rows in _runs(batches, 4, 2 * BLOCK):
            here = tuple(rows.column(i)[0].as_py() for i in range(3))
            ball, radius, n, at = (rows.column(i).to_numpy() for i in (4, 6, 7, 8))
            x = _units(rows.column(5), kind)
            if not rows.column(3)[0].as_py():
                lists = rows.column(9)
                owner = np.repeat(np.arange(len(ball)), lists.value_lengths().to_numpy())
                part = (ball, x, radius, n, owner * 2**32 + lists.flatten().to_numpy())
                if place == here:
                    part = (*[np.concatenate([a, b]) for a, b in zip(home[:4], part[:4])], np.append(home[4], part[4] + len(home[0]) * 2**32))
                place, home = here, part
            elif place == here:
                yield from compare(home, ball, x, radius, n, at)

    return search


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (ball, row, vector) sorted by ball, packed to blocks of one ball."""
    for block in _runs(batches, 1, BLOCK):
        ids = np.ascontiguousarray(block.column(1).to_numpy()).tobytes()
        yield pa.RecordBatch.from_arrays([block.column(0).slice(0, 1), pa.array([ids], pa.binary()), pa.array([b"".join(block.column(2).to_pylist())], pa.binary())],
                                         ["ball", "ids", "vectors"])


def _members(kind: type, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the vectors of two balls, from rows (a, b, ids_a, vectors_a, ids_b, vectors_b)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, *packs in zip(*[c.to_pylist() for c in batch.columns]):
                ids = [np.frombuffer(packs[k], np.int64) for k in (0, 2)]
                x, y = (_units(pa.array([p[i : i + len(p) // len(own)] for i in range(0, len(p), len(p) // len(own))], pa.binary()), kind)
                        for p, own in zip((packs[1], packs[3]), ids))
                linked = x @ y.T >= similarity
                if linked.any():
                    yield _rows("link", np.array([a]), np.array([b]))
                    for own, more in zip(ids, (linked.sum(axis=1), linked.sum(axis=0))):
                        yield _rows("count", own[more > 0], n=more[more > 0])

    return compare


def _balls(vectors: DataFrame, grid: Grid, kind: type, half: float) -> tuple[DataFrame, DataFrame]:
    """Balls, and which ball each vector is in.  A crowded cell takes several rounds, each a block's size smaller."""
    balls = vectors.select("grp", F.col("row").alias("ball"), "vector", F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("n"))
    member = vectors.select("row", F.col("row").alias("ball"))
    while True:
        cells = balls.mapInArrow(_placed(grid, kind), "grp string, cell int, ball long, vector binary, radius double, n long")
        order = ["grp", "cell", "ball"]
        gathered = cells.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_gather(kind, half), BALLS + ", into long")
        gathered = written(gathered, "balls")
        balls = gathered.where("ball = into").drop("into")
        moved = gathered.where("ball != into").select("ball", "into")
        member = member.join(moved, "ball", "left").select("row", F.coalesce("into", "ball").alias("ball"))
        counts = gathered.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("ball") != F.col("into")).alias("moved")).first()
        if counts["moved"] * 50 <= counts["all"]:
            return balls, written(member, "members")


def linked_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = 0.93, recall: float = 0.995
) -> DataFrame:
    """For every vector the number of others linked with it, and its component.

    Vectors are linked if their labels are equal and their cosine is ``similarity`` or more.
    Returns ``key``, n_links, component_id (the smallest key reachable by links) and kept
    (whether that is its own).  Vectors of different length are never linked, nor are those
    that are null, zero or hold a null or non-finite component, or whose label is null.  Rows that share a
    key count as separate vectors.  The codebooks are fitted to at most ``SAMPLE`` vectors; all are indexed.
    """
    kind = np.float64 if isinstance(df.schema[vector].dataType.elementType, T.DoubleType) else np.float32
    half = float(np.arccos(similarity)) / 2
    v = F.col("vector")
    usable = F.col("label").isNotNull() & F.exists(v, lambda x: x != 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"), F.col(f"`{label}`").alias("label"))
    rows = rows.select("row", "key", F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(":", F.size(v), F.col("label").cast("string"))).alias("grp"), "vector")
    rows = written(rows.mapInArrow(_raw(kind), f"row long, key {df.schema[key].dataType.simpleString()}, grp string, vector binary"), "vectors")
    vectors = rows.where("grp is not null").drop("key")

    sample = vectors.select("vector").orderBy(F.xxhash64("row")).limit(SAMPLE).toPandas()["vector"]
    if not len(sample):
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    grid = fit_grid(_units(pa.array(sample, pa.binary()), kind), vectors.count(), similarity, recall)

    balls, members = _balls(vectors, grid, kind, half)
    places = written(balls.mapInArrow(_visiting(grid, kind, half), BALLS + ", home int, visits array<int>"), "places")
    # A crowded cell is cut into blocks, each of which sees all visitors of the cell.
    cells = places.groupBy("grp", F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    columns = ["ball", "vector", "radius", "n", "home"]
    at_home = places.withColumn("cell", F.col("home")).join(cells, ["grp", "cell"])
    at_home = at_home.select("grp", "cell", F.pmod(F.xxhash64("ball"), "blocks").alias("block"), F.lit(False).alias("visitor"), *columns, "visits")
    visitors = places.select("grp", F.explode("visits").alias("cell"), *columns).join(cells, ["grp", "cell"])
    visitors = visitors.select("grp", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("visitor"),
                               *columns, F.lit(None).cast("array<int>").alias("visits"))
    met = at_home.union(visitors).repartition("grp", "cell", "block").sortWithinPartitions("grp", "cell", "block", "visitor")
    found = written(met.mapInArrow(_search(kind, similarity), FOUND), "found")

    pairs = found.where("kind = 'open'").select("a", "b")
    wanted = pairs.select(F.col("a").alias("ball")).union(pairs.select("b")).distinct()
    packs = members.join(wanted, "ball").join(vectors, "row").select("ball", "row", "vector")
    packs = written(packs.repartitionByRange("ball", "row").sortWithinPartitions("ball", "row").mapInArrow(_packed, "ball long, ids binary, vectors binary"), "packs")
    for side in ("a", "b"):
        pairs = pairs.join(packs.select(F.col("ball").alias(side), F.col("ids").alias(f"ids_{side}"), F.col("vectors").alias(f"vectors_{side}")), side)
    pairs = pairs.select("a", "b", "ids_a", "vectors_a", "ids_b", "vectors_b")
    compared = written(pairs.mapInArrow(_members(kind, similarity), FOUND), "compared")

    labels = components(found.union(compared).where("kind = 'link'").select("a", "b"))
    more = lambda t, name: t.where("kind = 'count'").groupBy(F.col("a").alias(name)).agg(F.sum("n").alias(f"{name}_links"))
    own = members.join(rows.select("row", "key"), "row").groupBy("ball").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("least"))
    own = own.join(more(found, "ball"), "ball", "left").join(labels.withColumnRenamed("id", "ball"), "ball", "left")
    own = own.withColumn("component", F.coalesce("component", "ball"))
    least = own.groupBy("component").agg(F.min("least").alias("component_id"))
    own = own.join(least, "component").select("ball", "component_id", (F.col("n") - 1 + F.coalesce("ball_links", F.lit(0))).alias("links"))
    each = members.join(own, "ball").join(more(compared, "row"), "row", "left")
    each = each.select("row", "component_id", (F.col("links") + F.coalesce("row_links", F.lit(0))).alias("n_links"))
    result = rows.select("row", "key").join(each, "row", "left")
    component = F.coalesce("component_id", "key")
    return result.select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"),
    )


def _raw(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrays as the bytes of their components; only those with a group."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [None if g is None else np.array(v, kind).tobytes() for g, v in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())], ["row", "key", "grp", "vector"])

    return pack


def linked_embeddings(spark: SparkSession, tables_root: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return linked_vectors(spark.read.parquet(f"{tables_root.rstrip('/')}/embeddings.parquet"))
