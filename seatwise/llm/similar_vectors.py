"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it takes the vectors whose cosine with it reaches a height
that few filters reach.  Similar vectors share filters, so only vectors of one filter
are compared.  The filters of one code are the sums of one short codeword for each part
of a randomly rotated space: 65,536 directions from 64 codewords.  The highest for a
vector are decoded from the best few codewords of each part.  Several rotations give
independent codes, so a pair missed by one is found by another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components, saved
from seatwise.llm.groups import whole_groups
from seatwise.llm.vectors import matrix, usable

#: Codewords of each part of a code.
CODEWORDS = 16
#: Rotations, each with a code of its own.
ROTATIONS = 8
#: A filter is compared in blocks of about this many vectors.
BLOCK = 512
#: Cells of at most so many vectors are compared together, pair by pair; there are very many of them.
FEW = 64
#: Pairs compared at once.
PAIRS = 1 << 14


class CapFilters:
    """Filters for vectors of one dimension; each vector takes the ``highest`` of each code."""

    def __init__(self, dimension: int, highest: int):
        random = np.random.default_rng(5)
        self.highest, self.codes = highest, []
        self.parts = np.array_split(np.arange(dimension), min(4, dimension))
        # The sums with the highest products use only the best ``highest`` codewords of each part.
        self.best = min(highest, CODEWORDS)
        self.choices = np.array(list(product(range(self.best), repeat=len(self.parts))))
        for _ in range(ROTATIONS):
            rotation = np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
            words = [random.standard_normal((CODEWORDS, len(part))) for part in self.parts]
            self.codes.append((rotation, [w / np.linalg.norm(w, axis=1, keepdims=True) for w in words]))

    def of(self, units: np.ndarray) -> np.ndarray:
        """The filters that take each unit vector, one row per vector."""
        found = []
        for number, (rotation, words) in enumerate(self.codes):
            turned = units @ rotation
            height, name = 0.0, np.int64(number + ROTATIONS * units.shape[1])  # no filter takes vectors of two lengths
            for k, (part, code) in enumerate(zip(self.parts, words, strict=True)):
                scores = turned[:, part] @ code.T
                top = np.argsort(-scores, axis=1)[:, : self.best]
                chosen = self.choices[:, k]
                height = height + np.take_along_axis(scores, top, axis=1)[:, chosen]
                name = name * CODEWORDS + top[:, chosen]
            found.append(np.take_along_axis(name, np.argsort(-height, axis=1)[:, : self.highest], axis=1))
        return np.concatenate(found, axis=1)


@cache
def _filters(dimension: int, highest: int) -> CapFilters:
    return CapFilters(dimension, highest)


def _taken(highest: int):
    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[np.ndarray] = [np.zeros(0, np.int64)] * batch.num_rows
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                vectors = matrix(batch.column(1).take(pa.array(rows)))
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                for i in range(0, len(rows), 1024):
                    for row, filters in zip(rows[i : i + 1024], _filters(int(n), highest).of(units[i : i + 1024]), strict=True):
                        found[row] = filters
            column = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["vec_id", "filters"])

    return taken


def _units(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _found(ids: np.ndarray, count: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The counts of all vectors that have links, and links that join the same groups as ``a``-``b``."""
    tree = _forest(a, b, len(ids))
    some = np.flatnonzero(count)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids[some], ids[tree[:, 0]]])),
         pa.array(np.concatenate([ids[some], ids[tree[:, 1]]])),
         pa.array(np.concatenate([count[some], np.zeros(len(tree), np.int64)]))], names=["a", "b", "links"])


def _compare_large(cell: pa.Table, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of one cell, from a product of its vectors."""
    ids, copies = cell.column("vec_id").to_numpy(), cell.column("copies").to_numpy()
    first, second = cell.column("first").to_numpy(), cell.column("second").to_numpy()
    units = _units(cell.column("embedding"))
    rows = np.flatnonzero(first)
    columns = np.flatnonzero(second)
    linked = units[rows] @ units[columns].T >= similarity
    if not linked.any():
        return
    # Filters below this one, as a 0/1 table of the vectors that have them.
    filters = cell.column("filters").combine_chunks()
    owner = np.repeat(np.arange(len(ids)), np.diff(filters.offsets.to_numpy()))
    values, this = filters.flatten().to_numpy(), cell.column("filter")[0].as_py()
    below = values < this
    _, column = np.unique(values[below], return_inverse=True)
    table = np.zeros((len(ids), column.max() + 1 if len(column) else 1), np.float32)
    table[owner[below], column] = 1
    linked &= table[rows] @ table[columns].T == 0
    linked &= ids[rows][:, None] != ids[columns][None, :]
    count = np.zeros(len(ids), np.int64)
    count[rows] += linked @ copies[columns]
    if not (first & second).all():
        count[columns] += copies[rows] @ linked
    a, b = np.nonzero(linked)
    yield _found(ids, count, rows[a], columns[b])


def _compare_small(cells: pa.Table, sizes: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of many cells of ``sizes`` vectors, all of one length, from a list of the pairs in each."""
    ids, copies, this = (cells.column(name).to_numpy() for name in ("vec_id", "copies", "filter"))
    first, second = cells.column("first").to_numpy(), cells.column("second").to_numpy()
    units = _units(cells.column("embedding"))
    filters = cells.column("filters").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    # Each vector is paired with those after it in its cell.
    after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(ids)) - 1
    a = np.repeat(np.arange(len(ids)), after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    meet = first[a] & second[b] | second[a] & first[b]
    a, b = a[meet], b[meet]
    pairs = []
    for i in range(0, len(a), PAIRS):
        x, y = a[i : i + PAIRS], b[i : i + PAIRS]
        near = np.einsum("ij,ij->i", units[x], units[y]) >= similarity
        x, y = x[near], y[near]
        earlier = np.zeros(len(x), bool)  # a smaller filter has both
        for k in range(filters.shape[1]):
            earlier |= (filters[x, k] < this[x]) & (filters[y] == filters[x, k, None]).any(axis=1)
        pairs.append((x[~earlier], y[~earlier]))
    if not any(len(x) for x, _ in pairs):
        return
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    count = np.zeros(len(ids), np.int64)
    np.add.at(count, a, copies[b])
    np.add.at(count, b, copies[a])
    yield _found(ids, count, a, b)


def _compare(similarity: float):
    """Count the links of each (bucket, cell) that no smaller shared filter has, and join what is linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", "cell"):
            keys = np.stack([table.column(key).to_numpy() for key in ("bucket", "cell")], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            sizes = np.diff(np.append(starts, len(keys)))
            for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
                yield from _compare_large(table.slice(start, size), similarity)
            dimensions = pc.list_value_length(table.column("embedding")).to_numpy()
            for dimension in np.unique(dimensions):
                small = (sizes <= FEW) & (dimensions[starts] == dimension)
                if small.any():
                    rows = np.flatnonzero(np.repeat(small, sizes))
                    yield from _compare_small(table.take(pa.array(rows)), sizes[small], similarity)

    return compare


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Pairs that join the same groups as the links ``a``-``b``: each member with its group's smallest."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, group[a], low)
        np.minimum.at(new, group[b], low)
        new = new[new]
        if (new == group).all():
            joined = np.flatnonzero(group != np.arange(n))
            return np.stack([joined, group[joined]], axis=1)
        group = new[group]


def similar_vectors(
    vectors: DataFrame, *, similarity: float = 0.98, highest: int = 4, block: int = BLOCK
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``similarity`` or more.

    Takes ``vec_id`` (whole number), ``embedding`` and ``label``.  Returns ``vec_id``,
    ``n_links`` (other vectors linked to it directly), ``component_id`` (smallest
    vec_id reachable by links, itself included) and ``kept`` (it is that vector).

    Equal vectors of one label are compared once, with their number.  A filter's
    vectors are compared in blocks, so its size is not limited; only counts and one
    link per member leave a block.  Each vector takes the ``highest`` filters of each
    code.  A linked pair is found if the two share at least one filter; at the defaults,
    none of 100,000 random pairs at the threshold shared none.

    Vectors that are null, empty or zero, or hold null or non-finite components, and
    vectors without a label link with nothing.  Vectors of different lengths never
    link.  Rows with a null vec_id are left out; repeated rows count once.
    """
    rows = (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").alias("label"), "embedding")
        .where("vec_id is not null").dropDuplicates(["vec_id"])
    )
    same = ["label", "x", "y"]
    plain = F.transform("embedding", lambda v: v + F.lit(0).cast("float"))  # -0.0 becomes 0.0
    keyed = saved(
        rows.withColumn("usable", F.col("label").isNotNull() & usable(F.col("embedding")))
        .select("vec_id", "embedding", *[
            F.when(F.col("usable"), column).otherwise(own).alias(name) for name, column, own in (
                ("label", F.xxhash64("label"), F.col("vec_id")), ("x", F.xxhash64(plain), F.lit(0)),
                ("y", F.xxhash64(F.lit(1), plain), F.lit(0)))
        ], "usable")
    )
    nodes = saved(keyed.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    distinct = (
        keyed.where("usable").join(nodes.select(F.col("node").alias("vec_id"), "copies"), "vec_id")
        .select("vec_id", "label", "copies", "embedding")
    )
    taken = saved(distinct.select("vec_id", "embedding").mapInArrow(_taken(highest), "vec_id bigint, filters array<bigint>"))
    labels = nodes.select(F.col("node").alias("vec_id"), "label")
    members = taken.join(labels, "vec_id").select("vec_id", F.explode("filters").alias("filter"), "label") \
        .withColumn("bucket", F.xxhash64("label", "filter"))
    buckets = saved(
        members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        .select("bucket", F.ceil(F.col("size") / block).alias("blocks"))
    )
    placed = members.join(buckets, "bucket").withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
    # Every pair of blocks is a cell; a vector is in those of its own block, as a row, a column or both.
    cells = placed.select("vec_id", "bucket", "filter", "own", "blocks", F.expr("explode(sequence(0L, blocks - 1)) AS other")) \
        .select("vec_id", "bucket", "filter", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("cell"),
                (F.col("own") <= F.col("other")).alias("first"), (F.col("own") >= F.col("other")).alias("second"))
    found = saved(
        cells.join(distinct.drop("label").join(taken, "vec_id"), "vec_id")
        .repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
        .mapInArrow(_compare(similarity), "a bigint, b bigint, links bigint")
    )
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = saved(
        nodes.join(groups, "node", "left").join(links, "node", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    )
    return keyed.select("vec_id", *same).join(named, same).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
