"""Document operators against brute force, round trips and held-out labels.  All texts are made up."""

import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatwise.llm import jobs
from seatwise.llm.components import connected_components, saved
from seatwise.llm.mixing import _training_rows, mixed_documents, mixing_rates, word_shares
from seatwise.llm.near_duplicates import near_duplicates
from seatwise.llm.packing import WordEncoder, packed_sequences
from seatwise.llm.quality import fit_preferences, fit_quality, quality_scores
from seatwise.llm.repeated_lines import _between_groups, _candidates, _lines, line_hashes, normal_form, repeated_lines, without_repeated_lines
from seatwise.llm.text_features import SHAPE, text_shapes, word_buckets
from seatwise.llm.token_counts import TokenCounter, token_counts
from seatwise.llm.toxicity import BITS, WordModel, fit_positive_unlabelled, toxicity_scores, without_toxic

SCHEMA = "doc_id bigint, text string, lang string, component_id string, kept string"
ODD = [None, "", " \n\t ", "one", "One  two", "one two", "x" * 70_000, "é 中 \U0001f600\n" * 9]


def documents(spark, texts, first=0):
    """Rows with odd extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, text, "en", None, "x") for i, text in enumerate(texts)], SCHEMA)


def near_copies(seed=3):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefg", k=4))
    texts = []
    for size in (40, 60, 120):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(size)] = word()
            texts.append(" ".join(copy).upper() if edits == 2 else "\n".join(copy))
    return texts


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(sets, linked):
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if group[j] < group[i] and linked(sets[i], sets[j]):
                    group[i] = group[j]
    return group


@pytest.mark.parametrize("block_shingles", [100_000, 60])
def test_near_duplicates_equal_brute_force(spark, block_shingles):
    texts = near_copies() + ODD
    docs = documents(spark, texts).unionByName(documents(spark, [None]).withColumn("doc_id", F.lit(None).cast("bigint")))
    docs = docs.unionByName(documents(spark, texts[:2]))  # repeated rows
    got = {row.doc_id: row for row in near_duplicates(docs, block_shingles=block_shingles).collect()}
    sets = dict(enumerate(map(shingles, texts)))
    want = brute_components(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 75 * len(a | b))
    assert {i: row.component_id for i, row in got.items()} == want
    assert {i: row.n_shingles for i, row in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_a_table_joined_with_its_copy(spark):
    texts = []
    for pair in range(12):
        words = [f"w{pair}x{i}" for i in range(40)]
        texts += [" ".join(words), " ".join([*words[:-1], "end"])]
    docs = documents(spark, texts)
    got = {row.doc_id: row.component_id for row in near_duplicates(docs.unionByName(docs)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_long_texts_have_the_tokens_of_one_piece(spark):
    counter = TokenCounter(jobs.tokenizer("piece_bpe_32k.model"))
    for text in [*near_copies(), "a" * 3000, "  " * 900 + "x", " é\n\n y  " * 300, "中文 \U0001f600" * 400]:
        assert counter.long_count(text, 300, 20) == len(counter.model.encode(text))
    docs = documents(spark, ODD + [" ".join(near_copies()) * 30])
    for row in token_counts(docs, jobs.tokenizer("piece_bpe_32k.model")).collect():
        text = (ODD + [" ".join(near_copies()) * 30])[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(counter.model.encode(text)))


def test_packed_pieces_rebuild_every_document(spark):
    texts = near_copies() + ODD + ["<|endoftext|> don't  stop"]
    file = jobs.tokenizer("word_bpe_49k.json")
    rows = packed_sequences(documents(spark, texts).repartition(3), file, length=64).collect()
    tokenizer = WordEncoder(file).tokenizer
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert all(fill[s] == 64 for s in range(len(fill) - 1))
    assert packed_sequences(documents(spark, []), file).count() == 0


def test_words_of_earlier_texts_are_not_encoded_again():
    letters = "abcdefgh"
    words = [a + b + c + d + e + f for a in letters for b in letters for c in letters for d in letters for e in letters for f in "abcd,."]
    texts = pa.array([" ".join(words), "Wait... what?! Ünder the\tİ, don't <|endoftext|> ſo. 3.5; a.b (x) K\u212a"])
    encoder = WordEncoder(jobs.tokenizer("word_bpe_49k.json"))
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
    ids, ends = encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == want
    encoder.tokenizer = None
    assert (encoder.encode(texts)[0] == ids).all()


def test_repeated_lines_keep_one_occurrence(spark):
    line = " ".join(f"word{i}" for i in range(60))
    near = line.replace("word30", "word3O")
    texts = [f"first\n{line}\n***", f"{line.upper()}!\nsecond", f"third\n{near}\n***", line, None, ""]
    docs = documents(spark, texts)
    got = {tuple(row) for row in repeated_lines(docs).collect()}
    assert got == {(1, 0), (3, 0), (2, 1)}
    kept = {row.doc_id: row.text for row in without_repeated_lines(docs).collect()}
    assert (kept[0], kept[1], kept[3], kept[4], kept[5]) == (texts[0], "second", "", None, "")
    assert without_repeated_lines(docs).columns == docs.columns
    assert repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_a_tenth_of_edits_are_repeated(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    passage = [word() for _ in range(8)]
    texts = []
    for size in [2, 3, 7, 11, 20, 40] + [50] * 70:
        line = [word() for _ in range(size)] + passage * (size == 50)
        near = list(line)
        for at in pick.sample(range(size), size // 12):
            near[at] = word()
        if near == line:
            near[0] = near[0][:2] + "z" + near[0][3:]
        texts += [" ".join(line), " ".join(near)]
    got = {tuple(row) for row in repeated_lines(documents(spark, texts)).collect()}
    assert got == {(i, 0) for i in range(1, len(texts), 2)}


def test_every_near_line_is_found_among_many(spark):
    """Made-up lines; each has one copy with as many edits as are allowed."""
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    texts = []
    for size in [2, 3, 5, 9] * 150 + [12, 20, 31, 60] * 60:
        line = [word() for _ in range(size)]
        near = list(line)
        if size < 12:
            text = list(" ".join(line))
            for at in pick.sample([i for i, c in enumerate(text) if c != " "], len(text) // 10):
                text[at] = "z"
            near = "".join(text).split(" ")
        else:
            for at in pick.sample(range(size), size // 10):
                near[at] = word()
        texts += [" ".join(line), " ".join(near)]
    got = {tuple(row) for row in repeated_lines(documents(spark, texts)).collect()}
    assert got == {(i, 0) for i in range(1, len(texts), 2)}


def test_texts_of_long_lines_are_not_stored(spark):
    pick = random.Random(8)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=30)) for _ in range(150)) for _ in range(400)]
    folder = Path(saved(spark.range(1)).sparkSession.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(file.stat().st_size for file in folder.rglob("part-*"))
    docs, before = documents(spark, texts), stored()
    assert repeated_lines(docs).count() == 0
    assert 0 < stored() - before < sum(map(len, texts)) / 2


def test_lines_with_a_passage_in_common_are_not_paired_by_it(spark):
    """Made-up lines; their pairs would grow with the square of the lines."""
    passage = "see the notes at the end"
    texts = [" ".join([*(f"a{i}x{j}" for j in range(4)), passage, *(f"b{i}x{j}" for j in range(4))]) for i in range(100)]
    texts += [f"{i * 7919} {passage} {i * 104729}" for i in range(100)]
    texts += [texts[0].replace("a0x0", "other"), texts[150].replace("notes", "motes")]
    groups = spark.createDataFrame([], "node bigint, component bigint")
    assert 2 <= _between_groups(_lines(documents(spark, texts)), groups, 90).count() < 1000


def test_unrelated_lines_are_no_candidates(spark):
    pick = random.Random(9)
    texts = ["\n".join(" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(15)) for _ in range(200)) for _ in range(10)]
    assert _candidates(line_hashes(_lines(documents(spark, texts)))).count() < 20


def test_saved_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = shuffled()
    rows = saved(spark.range(1000).groupBy(F.col("id") % 100).count())
    for _ in range(50):  # files are removed in the background
        if not (left := shuffled() - before):
            break
        time.sleep(0.2)
    assert not left and rows.count() == 100


def test_near_lines_of_a_corpus_against_brute_force(spark, data_root):
    """Every pair of distinct lines is compared by edit distance where lengths and words allow it to be near."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    split = docs.where("text is not null").select("doc_id", F.transform(F.split("text", "\n"), normal_form).alias("lines"))
    lines = [(r.doc_id, i, text) for r in split.collect() for i, text in enumerate(r.lines) if text]
    first = {}
    for doc_id, line, normal in sorted(lines):
        first.setdefault(normal, (doc_id, line))
    distinct = list(first)
    words = [set(text.split()) for text in distinct]
    holders = {}
    for i, found in enumerate(words):
        for word in found:
            holders.setdefault(word, []).append(i)
    pairs = []
    for i, found in enumerate(words):
        shared = Counter(j for word in found for j in holders[word] if j < i)
        pairs += [(i, j) for j, n in shared.items() if 2 * n >= max(len(found), len(words[j]))
                  and abs(len(distinct[i]) - len(distinct[j])) * 10 <= max(len(distinct[i]), len(distinct[j]))]
    table = spark.createDataFrame([(i, j, distinct[i], distinct[j]) for i, j in pairs], "i int, j int, a string, b string")
    near = table.repartition(16).where("levenshtein(a, b) * 10 <= greatest(length(a), length(b))").collect()
    group = list(range(len(distinct)))
    for i, j in [(r.i, r.j) for r in near] * 4:
        group[i] = group[j] = min(group[i], group[j])
    kept = {}
    for text, i in zip(distinct, group):
        kept[i] = min(kept.get(i, first[text]), first[text])
    place = dict(zip(distinct, group))
    want = {(doc_id, line) for doc_id, line, text in lines if kept[place[text]] != (doc_id, line)}
    exact = {(doc_id, line) for doc_id, line, text in lines if first[text] != (doc_id, line)}
    got = {tuple(r) for r in repeated_lines(docs).collect()}
    assert exact - got == set() and len(want - exact) > 100
    assert len((want - exact) & got) >= 0.9 * len(want - exact)
    assert len(got - want) <= 0.01 * len(got)  # near by words, not quite by characters


def test_training_texts_are_sent_without_the_words_they_lack():
    texts = pa.array(["one two two", "", None])
    (sent,) = _training_rows(iter([pa.RecordBatch.from_arrays([pa.array(["a", "b", None]), texts], names=["domain", "text"])]))
    assert sum(len(r["places"]) + len(r["shares"]) for r in sent.to_pylist()) == 2 * (2 + 4)
    shares = word_shares(texts)[0]
    for want, row in zip(shares, sent.to_pylist(), strict=True):
        found = np.zeros_like(want)
        found[np.frombuffer(row["places"], np.uint16)] = np.frombuffer(row["shares"], np.float32)
        assert (found == want).all()


def test_rare_domains_gain_weight(spark):
    texts = [f"the and of with {i} the" for i in range(90)] + [f"der und von mit {i} der" for i in range(30)]
    docs = documents(spark, texts + [None, ""]).withColumn("lang", F.when(F.col("doc_id") < 90, "en").otherwise("de"))
    labelled = docs.withColumn("domain", F.col("lang"))
    rows = [r for r in mixing_rates(docs, labelled, weights={"en": 0.5, "de": 0.5}).collect() if r.tokens]
    total = {d: sum(r.tokens * r.rate for r in rows if r.domain == d) for d in ("en", "de")}
    assert abs(total["de"] / sum(total.values()) - 0.5) < 0.05
    mixed = mixed_documents(docs, labelled, least=1.0)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.count()
    assert mixing_rates(docs.limit(0), labelled.limit(0)).count() == 0


def test_classifiers_give_every_text_a_score(spark):
    shape = np.random.default_rng(0).random((40, len(SHAPE)))
    quality = fit_preferences(shape + 1, shape)
    assert (quality.ranks(shape + 1) > quality.cut).all() and (quality.ranks(shape) < quality.cut).all()
    toxic = fit_positive_unlabelled([np.array([1, 2])] * 30, [np.array([2, 3])] * 90, 0.1)
    assert toxic.weights[1] > 0 and fit_positive_unlabelled([], [], 0.1).constant < 0
    docs = documents(spark, ODD)
    for scores in (quality_scores(docs, quality), toxicity_scores(docs, toxic)):
        assert all(0 <= row.score <= 1 for row in scores.collect()) and scores.count() == len(ODD)
    assert len(toxic.scores(pa.array([None, "a"]))) == 2


def test_toxic_rows_go_whatever_their_id(spark):
    """The texts are made up; "vile" stands for any word that tells toxic texts."""
    weights = np.zeros(1 << BITS, np.float32)
    weights[next(word_buckets(pa.array(["vile"]), BITS))] = 8
    model = WordModel(weights, -4.0)
    rows = [(None, "vile"), (None, "calm"), (1, "vile vile"), (1, "calm"), (1, "calm"), (2, None), (3, "")]
    docs = spark.createDataFrame([(*row, "en", None, "x") for row in rows], SCHEMA)
    kept = without_toxic(docs, model, least=0.3)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if "vile" not in (r.text or ""))
    assert without_toxic(docs.limit(0), model, least=0.3).count() == 0


def test_share_of_poor_texts_does_not_depend_on_the_sample(spark):
    pick = random.Random(8)
    good = [pick.random() < 0.85 for _ in range(1200)]
    # Poor texts have more digits on average, but the two kinds overlap.
    texts = [" ".join(pick.choice(["12", "34"]) if pick.random() < pick.gauss(0.3 if g else 0.45, 0.1) else "word"
                      for _ in range(60)) for g in good]
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(good)), "doc_id bigint, good boolean")
    scores = quality_scores(docs, fit_quality(docs, labels))
    assert abs(scores.where("score < 0.5").count() / len(texts) - good.count(False) / len(texts)) < 0.05


def test_quality_is_learnt_from_every_labelled_text(spark, monkeypatch):
    """Only one text in 40 tells that digits are poor; all groups of texts count."""
    monkeypatch.setattr("seatwise.llm.quality.GROUP", 100)
    texts = ["12 34 56 78" if i % 40 == 0 else "some plain words here" for i in range(800)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 40 != 0).alias("good"))
    model = fit_quality(docs, labels)
    assert np.allclose(model.mean, text_shapes(pa.array(texts)).mean(axis=0))
    scores = {row.doc_id: row.score for row in quality_scores(docs, model).collect()}
    assert all((score < 0.5) == (i % 40 == 0) for i, score in scores.items())


@pytest.mark.parametrize(("job", "label", "least"), [("document_quality", "quality", 0.97), ("document_toxicity", "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = getattr(jobs, job)(spark, root).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(a == b for a, b in rows) / len(rows) >= least
    # Most texts are good and clean, so the poor and the toxic ones must be found for their own sake.
    rare = int(label == "toxic")
    found, real, both = (sum(map(test, rows)) for test in (
        lambda r: r[0] == rare, lambda r: r[1] == rare, lambda r: r[0] == r[1] == rare))
    assert both >= 0.9 * real and both >= 0.75 * found
