"""Vector operators against brute force and web archives as round trips.  All rows are made up."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from seatwise.llm.nearest_vectors import nearest_vectors
from seatwise.llm.similar_vectors import _compare, similar_vectors
from seatwise.llm.web_archives import read_archives, write_archives

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [1.0, 2.0]]


def vectors(spark):
    random = np.random.default_rng(1)
    base = random.standard_normal((30, 16))
    rows = np.concatenate([base, *(base[:6] + random.standard_normal((6, 16)) * s for s in (0.02, 0.05, 0.2, 0.25)), base[:3]])
    rows = [*rows.astype(np.float32).tolist(), *ODD]
    table = [(i, v, None if i % 17 == 5 else True, "x") for i, v in enumerate(rows)]
    return rows, spark.createDataFrame(table, "vec_id bigint, embedding array<float>, label boolean, n_links string")


def whole(vector):
    return vector is not None and len(vector) == 16 and None not in vector and np.isfinite(vector).all() and any(vector)


def test_similar_vectors_equal_brute_force(spark):
    rows, table = vectors(spark)
    ids = [i for i, v in enumerate(rows) if whole(v) and i % 17 != 5]
    units = np.array([rows[i] for i in ids])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    group = np.array(ids)
    for _ in ids:
        group = np.minimum(group, np.where(linked, group[None, :], len(rows)).min(axis=1))
    want = {i: (0, i) for i in range(len(rows))} | {
        i: (n - 1, g) for i, n, g in zip(ids, linked.sum(axis=1).tolist(), group.tolist(), strict=True)}
    for block in (512, 4):
        got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table, block=block).collect()}
        assert got == want
    assert similar_vectors(table.limit(0)).count() == 0


def test_small_cells_are_compared_together():
    """Twenty thousand made-up pairs, each in a cell of its own; every second pair is similar."""
    n = 20_000
    random = np.random.default_rng(2)
    one = random.standard_normal((n, 8))
    other = np.where(np.arange(n)[:, None] % 2 == 0, one * 2, -one)
    rows = np.stack([one, other], axis=1).reshape(2 * n, 8)
    cell = np.repeat(np.arange(n), 2)
    yes = np.ones(2 * n, bool)
    table = pa.table({
        "vec_id": np.arange(2 * n), "bucket": cell, "cell": 0 * cell, "filter": cell, "first": yes, "second": yes,
        "copies": 0 * cell + 1, "embedding": rows.tolist(), "filters": cell[:, None].tolist()})
    found = list(_compare(0.98)(iter(table.to_batches(max_chunksize=4999))))
    assert len(found) < 20
    links = pa.Table.from_batches(found).to_pandas()
    assert set(links.a[links.links > 0]) == set(np.flatnonzero(cell % 2 == 0))
    assert set(zip(links.a[links.links == 0], links.b[links.links == 0], strict=True)) == {(2 * i + 1, 2 * i) for i in range(0, n, 2)}


def test_nearest_vectors_equal_brute_force(spark):
    rows, table = vectors(spark)
    ids = np.array([i for i, v in enumerate(rows) if whole(v)])
    points = np.array([rows[i] for i in ids])
    found = nearest_vectors(table, table.where("vec_id % 5 = 0"), k=4, block=20, queries_at_once=4).collect()
    hits = total = 0
    for query in ids[ids % 5 == 0]:
        distance = np.sqrt(((points - points[ids == query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:4]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4]
        hits += len({r.vec_id for r in mine} & set(ids[order].tolist()))
        total += 4
    assert hits / total >= 0.9
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_archived_pages_come_back_whole(spark, scratch):
    long = "<p>" + "é\r\n\r\n" * 60
    html = [long, long, None, "", "short", "short", long + "x", "WARC/1.1\r\n\r\n" * 50, long]
    pages = spark.createDataFrame(
        [(i, None if i == 3 else f"http://a.example/{i}\r\n", h, 1) for i, h in enumerate(html)],
        "page_id bigint, url string, html string, offset int")
    index = write_archives(pages.repartition(3), scratch)
    got = {r.page_id: r for r in read_archives(index, scratch).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if i in (1, 8) else ("response", None))
        assert got[i].payload == (None if i in (1, 8) else payload)
    some = read_archives(index.where(F.col("page_id").isin(4, 7)), scratch).collect()
    assert {r.page_id for r in some} == {4, 7}
    spread = read_archives(index, scratch, task_bytes=100)
    assert spread.rdd.getNumPartitions() >= 5 and spread.count() == len(html)
    assert write_archives(pages.limit(0), scratch).count() == 0
