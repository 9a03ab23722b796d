"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

Two fixed permutations give the whole signature.  The first places a shingle on a
ring; the second is a table of values around the ring, and coordinate k reads it
k places further on.  All coordinates of one shingle are thus one contiguous slice
of the table, and a signature is the element-wise minimum of such slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components, saved
from seatwise.llm.groups import key_groups
from seatwise.llm.hashing import mix, shingle_sets
from seatwise.llm.key_marks import holding

RING = 1 << 20
#: A bucket of the signature bands is compared in blocks of about this many shingles.
BLOCK_SHINGLES = 100_000
#: A bucket's lowest bits are the number of its band.
BAND = "(bucket & 63)"


@cache
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    place, value = random.permutation(RING), random.permutation(RING).astype(np.uint32)
    around = np.concatenate([value, value[:coordinates]])
    return place, np.lib.stride_tricks.sliding_window_view(around, coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of shingle hashes."""
    place, slices = _permutations(coordinates)
    at = place[(shingles & np.uint64(RING - 1)).astype(np.int64)]
    parts = [slices[at[i : i + 1024]].min(axis=0) for i in range(0, len(at), 1024)]
    return np.minimum.reduce(parts)


def _sketches(width: int, bands: int, rows: int):
    salt = mix(np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    band = np.arange(bands, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes, digests, keys = [], [], []
            for doc_id, found in zip(ids, shingle_sets(batch.column(1), width), strict=True):
                sizes.append(len(found))
                if not len(found):
                    digests.append((int(doc_id), 0))
                    keys.append(np.zeros(0, np.int64))
                    continue
                mixed = mix(found)
                digests.append(tuple(np.array([found.sum(), mixed.sum()], np.uint64).view(np.int64).tolist()))
                parts = signature(found, bands * rows).reshape(bands, rows).astype(np.uint64)
                hashes = mix((parts * salt).sum(axis=1) + band)
                keys.append((hashes >> np.uint64(6) << np.uint64(6) | band).view(np.int64))
            first, second = zip(*digests, strict=True) if digests else ((), ())
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sketch


def block_links(sets: list[np.ndarray], probes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of one block into the groups that all its links would make.

    ``probes`` marks the sets that may be compared with all others; the rest are
    known to belong together.  Sets of the largest group found so far need no
    comparison of their own, because every set outside it is compared with them.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, word = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(word, kind="stable")
    posting, holders = np.concatenate([[0], np.cumsum(np.bincount(word))]), owner[order]
    start = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(sets))
    if not probes.all():
        group[~probes] = np.flatnonzero(~probes)[0]
    waiting, links = probes.copy(), []
    while True:
        main = group[~probes][0] if not probes.all() else np.bincount(group).argmax()
        rest = np.flatnonzero(waiting & (group != main))
        if not len(rest):
            return links
        one = rest[0]
        waiting[one] = False
        words = word[start[one] : start[one + 1]]
        counts = posting[words + 1] - posting[words]
        at = np.repeat(posting[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[one] - common))
        for other in linked[np.unique(group[linked], return_index=True)[1]]:
            if group[other] != group[one]:
                links.append((int(one), int(other)))
                group[group == group[other]] = group[one]


def _confirm(width: int, percent: int):
    """Compare the documents of each (bucket, cell); rows arrive sorted by them."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []

        def out() -> pa.RecordBatch:
            ends = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for block in key_groups(batches, "bucket", "cell"):
            if block.num_rows > 1:
                ids, probes = block.column("doc_id").to_numpy(), block.column("probe").to_numpy()
                sets = [found for part in block.column("text").chunks for found in shingle_sets(part, width)]
                found += [(ids[i], ids[j]) for i, j in block_links(sets, probes, percent)]
            if len(found) >= 10_000:
                yield out()
                found = []
        yield out()

    return confirm


def _links(texts: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links within each (bucket, cell) of ``cells(doc_id, bucket, cell, probe)``."""
    rows = holding(texts, "doc_id", cells).select("bucket", "cell", "doc_id", "probe", "text")
    return (
        rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
        .mapInArrow(_confirm(width, percent), "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 75, bands: int = 40, rows: int = 5,
    early_bands: int = 6, block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (whole number) and ``text``; other columns are ignored.  Returns
    one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id reachable by links, itself included) and ``kept`` (it is that document).

    * Equal shingle sets are one node from the start, so copies cost one row each.
    * Two sets meet when one of ``bands`` bands of ``rows`` signature coordinates is
      equal; at the defaults a pair at the threshold is missed once in 50,000.  At most
      64 bands are possible.
    * The ``early_bands`` are compared first and join most near copies.  In the buckets
      of the other bands, only documents outside the bucket's main group are then
      compared with the rest of it, so texts that are already joined need not move again.
    * A bucket is compared in blocks of bounded size.  Where it needs several, the
      documents that did not join its main group are compared with all of its blocks,
      so no link between groups is lost and no pair table is built.

    A null or wordless text has no shingles and no links.  Rows with a null doc_id
    are left out.  Repeated rows count once; a doc_id that comes with several texts
    takes the smallest component that one of them is in.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    sketches = saved(texts.mapInArrow(
        _sketches(width, bands, rows),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>",
    ).withColumn("row", F.monotonically_increasing_id()))
    same = ["set_a", "set_b"]
    # One row stands for each set; a repeated row would cancel out of the checksum that tells buckets apart.
    sets = saved(sketches.groupBy(*same).agg(F.min("doc_id").alias("node"), F.min_by("row", "doc_id").alias("row")))
    nodes = saved(sketches.join(sets.select("row"), "row").select("doc_id", "n_shingles", "bands"))
    members = nodes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    # Most buckets hold one document, so only a count of each is shuffled at first.
    shared = saved(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket"))
    members = saved(holding(members, "bucket", shared))
    # Buckets with the same documents are one; the earliest band names it.
    buckets = saved(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.sum("n_shingles").alias("weight"), F.bit_xor(F.xxhash64("doc_id")).alias("x"))
        .groupBy("size", "weight", "x").agg(F.min_by("bucket", F.expr(BAND)).alias("bucket"))
        .select("bucket", F.ceil(F.col("weight") / block_shingles).alias("blocks"))
    )
    placed = saved(
        holding(members, "bucket", buckets)
        .select("doc_id", "bucket", "blocks", F.pmod(F.xxhash64("doc_id", "bucket"), "blocks").alias("cell"), "n_shingles")
    )
    early = f"{BAND} < {early_bands}"
    cells = placed.where(early).select("doc_id", "bucket", "cell", F.lit(True).alias("probe"))
    groups = saved(connected_components(_links(texts, cells, width, percent)))
    # What the early bands have compared in one block is settled; so is a bucket inside one group.
    cells = saved(_unsettled(placed.where(f"blocks > 1 or not {early}"), groups, block_shingles))
    if not cells.isEmpty():
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = saved(connected_components(known.unionByName(_links(texts, cells, width, percent))))
    named = saved(
        sets.join(groups, "node", "left")
        .select(*same, F.coalesce("component", "node").alias("component_id"))
    )
    result = (
        sketches.select("doc_id", "n_shingles", *same).join(named, same)
        .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _unsettled(split: DataFrame, groups: DataFrame, block_shingles: int) -> DataFrame:
    """Every document outside its bucket's main group, beside every block of the bucket."""
    known = saved(
        split.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    main = (
        known.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        .groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("bucket", F.col("main.component").alias("main"))
    )
    marked = saved(known.join(saved(main), "bucket").withColumn("probe", F.expr("component <> main")))
    parts = saved(
        marked.where("probe").groupBy("bucket")
        .agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("parts"))
    )
    # A cell is one block of the main group, or of the rest, beside one part of the rest.
    beside = marked.join(parts, "bucket")
    rows = beside.select(
        "doc_id", "bucket", "probe", F.expr("explode(sequence(cell, parts * blocks - 1, blocks)) AS cell")
    )
    probes = beside.where("probe").withColumn("first", F.expr("pmod(xxhash64(bucket, doc_id), parts) * blocks")).select(
        "doc_id", "bucket", "probe", F.expr("explode(sequence(first, first + blocks - 1)) AS cell")
    )
    return rows.unionByName(probes).distinct()
