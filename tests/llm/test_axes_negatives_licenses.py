"""Whitening, hard negatives and license notices against brute force.  All rows are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import jobs
from seatwise.llm.hard_negatives import hard_negatives
from seatwise.llm.license_notices import license_notices
from seatwise.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [None] + [1.0] * 11, [NAN] + [1.0] * 11, [-INF] + [1.0] * 11, [1.0, 2.0]]


def table(spark, vectors):
    """Vectors with labels 0 to 2, some null, a repeated row and an extra column that clashes with results."""
    rows = [(i, v, None if i % 13 == 4 else i % 3, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, rows[3]], "vec_id bigint, embedding array<float>, label int, whitened string")


def test_whitened_vectors_equal_local_algebra(spark):
    random_numbers = np.random.default_rng(2)
    points = (random_numbers.standard_normal((70, 12)) @ random_numbers.standard_normal((12, 12)) + 50).astype(np.float32)
    points[:, 5] = 7  # a dimension without variance
    found = whiten(table(spark, points.tolist() + ODD), components=20)
    kept = np.concatenate([points, points[3:4]]).astype(float)
    centred = kept - kept.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(kept))
    assert found.count == len(kept) and found.identity_error < 1e-9
    np.testing.assert_allclose(found.variances, variances[::-1][:11], rtol=1e-9)
    want = np.abs(centred @ axes[:, ::-1][:, :11] / np.sqrt(variances[::-1][:11]))
    rows = found.rows.collect()
    assert len(rows) == len(kept)
    for row in rows:
        np.testing.assert_allclose(np.abs(row.whitened), want[row.vec_id], atol=1e-8)


def test_vectors_without_variance_have_no_axes(spark):
    same = table(spark, [[1.0, 2.0]] * 5)
    assert [r.whitened for r in whiten(same).rows.collect()] == [[]] * 6
    assert whiten(same.limit(0)).rows.count() == 0


@pytest.mark.parametrize("whole", [True, False])
def test_hard_negatives_equal_brute_force(spark, whole):
    points = np.random.default_rng(4).standard_normal((12, 12)).repeat(14, axis=0)
    points = points + np.random.default_rng(5).standard_normal(points.shape) * 0.4
    points = np.floor(points * 3) if whole else points.astype(np.float32)
    vectors = table(spark, points.tolist() + ODD)
    found = hard_negatives(vectors, vectors.where("vec_id % 5 = 0"), positives=3, negatives=4, block=40, anchors_at_once=10)
    got = {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score) for r in found.collect()}
    ids = np.array([i for i in range(len(points)) if i % 13 != 4])
    want = {}
    for anchor in ids[ids % 5 == 0]:
        score = {int(i): float(points[i].astype(float) @ points[anchor].astype(float)) for i in ids if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if i % 3 == anchor % 3][:3]:
            high = score[positive]
            near = [i for i in order if i % 3 != anchor % 3 and 0.8 * high <= score[i] <= high][:4]
            want |= {(anchor, positive, k): (i, high, score[i]) for k, i in enumerate(near, 1)}
    assert len(want) > 50 and got.keys() == want.keys()
    for key, (negative, high, low) in want.items():
        assert got[key][0] == negative
        np.testing.assert_allclose(got[key][1:], (high, low), rtol=1e-12)
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_license_notices_are_found_with_edits(spark):
    texts = [
        "Under the Apache-License, Version 2.0; APACHE license", "the apache licence", "apache licensed", "apachelicense",
        "GNU Genral Public\nLicence v3", "CC BY-NC 4.0", "cc bye", "é MIT LICENSEé, mit\tlicense", "it license",
        None, "", " .,- ", "mit license " * 3000, "word " * 50_000 + "Apache License",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, matches string")
    rows = {r.doc_id: r for r in license_notices(docs).collect()}
    found = {i: [(m.label, m.edits, m.first_word, m.words) for m in r.matches] for i, r in rows.items()}
    assert found[0] == [("apache", 0, 2, 2), ("apache", 0, 7, 2)]
    assert found[1] == [("apache", 1, 1, 2)] and found[2] == [("apache", 1, 0, 2)] and found[3] == [("apache", 1, 0, 1)]
    assert found[4] == [("gpl", 2, 0, 4)] and found[5] == [("cc-by", 0, 0, 2), ("cc-by-nc", 0, 0, 3)]
    assert found[7] == [("mit", 0, 3, 2)] and len(found[12]) == 3000 and found[13] == [("apache", 0, 50_000, 2)]
    assert not any(found[i] for i in (6, 8, 9, 10, 11)) and rows[11].n_words == 0
    assert license_notices(docs.limit(0)).count() == 0


def test_every_notice_within_its_edits_is_found(spark):
    """Random edits at random places, so that each piece is hit in some texts."""
    pick = random.Random(6)
    notice, texts = "redistribution and use in source and binary forms", []
    for _ in range(300):
        text = list(notice)
        for _ in range(4):
            at = pick.randrange(1, len(text) - 1)
            text[at : at + pick.randrange(2)] = pick.choice(["", "q", "z"])
        texts.append(f"some {''.join(text)} words")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert license_notices(docs, {notice: "bsd"}).where(F.size("matches") != 1).count() == 0


def test_license_report_counts_exact_phrases(spark, data_root):
    root = f"{data_root}/sf0.01"
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = {r.doc_id: r for r in jobs.document_licenses(spark, root).collect()}
    for doc_id, text in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        row = got[doc_id]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
