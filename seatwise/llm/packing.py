"""Packs tokenised documents into training sequences by concatenating and cutting.

The first pass encodes every text once and stores its ids with their place in their
partition.  Prefix sums over the partitions' totals turn these into places in one
global run of tokens.  The second pass cuts that run into windows of equal length.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.components import saved

#: Distinct words whose ids one Python worker keeps; they take about 40 bytes each.
KEPT_WORDS = 500_000
#: Words of ASCII letters with marks behind them, which most words are.
PLAIN = "^[A-Za-z]+[.,;:!?]*$"
#: Token ids handed on at once, whatever the length of a document.
BATCH_IDS = 1 << 20


class WordEncoder:
    """Ids of whole texts from a tokenizer that treats white space as nothing but a word boundary.

    For such a tokenizer the ids of a text are those of its words in order, so each
    distinct word is encoded once.  Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole = self._encode(["Two words,\n and\t\tmore  words 12 34 "])[0]
        self.by_word = whole == sum(self._encode(["Two", "words,", "and", "more", "words", "12", "34"]), [])
        self.plain = self._plain_tokenizer() if self.by_word else None
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_tokenizer(self):
        """The same model for plain words in lower case, which need no normalizer and are split by spaces alone.

        None unless the tokenizer takes letters and marks apart, ignores case and marks the end of each part.
        """
        from tokenizers import Tokenizer, pre_tokenizers

        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not suffix or any(re.fullmatch("[A-Za-z.,;:!?]*", token.content) for token in added):
            return None
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        alphabet = string.ascii_letters
        probe = [alphabet, *alphabet, *(f"Word{mark}" for mark in [*".,;:!?", "...", "?!", ".,;:!?"])]
        parts = [part for word in probe for part in re.findall("[a-z]+|[^a-z]+", word.lower())]
        same = plain.encode(" ".join(parts), add_special_tokens=False).ids == sum(self._encode(probe), [])
        return plain if same else None

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and how many each has, from one call with the words side by side."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.concatenate([[0], np.cumsum([len(word) + 1 for word in words])])
        token_starts = np.fromiter((start for start, _ in found.offsets), np.int64)
        owners = np.searchsorted(starts, token_starts, side="right") - 1
        return np.array(found.ids, np.uint32), np.bincount(owners, minlength=len(words))

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_word_ids``, for plain words: the ends of their parts are told by the ids."""
        marked = pc.match_substring_regex(words, "[^A-Za-z]$").to_numpy(zero_copy_only=False)
        parts = pc.replace_substring_regex(pc.ascii_lower(words), "^([a-z]+)([^a-z]+)$", r"\1 \2").to_pylist()
        joined = [" ".join(parts[i : i + 500]) for i in range(0, len(parts), 500)]
        ids = np.concatenate([np.array(found.ids, np.uint32) for found in self.plain.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(self.last[ids])[np.cumsum(1 + marked) - 1] + 1
        return ids, np.diff(ends, prepend=0)

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Keep the ids of new words."""
        is_plain = pc.match_substring_regex(words, PLAIN) if self.plain else pa.array(np.zeros(len(words), bool))
        plain, others = words.filter(is_plain), words.filter(pc.invert(is_plain))
        found = [self._plain_ids(plain)] if len(plain) else []
        rest = others.to_pylist()
        found += [self._word_ids(rest[i : i + 200]) for i in range(0, len(rest), 200)]
        self.words = pa.concat_arrays([self.words, plain, others])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([counts for _, counts in found]))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each text begin and end."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = self._encode(texts.to_pylist())
            return np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in found)]), np.cumsum(
                [0, *map(len, found)])
        if len(self.words) > KEPT_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(texts)
        rows = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.string())
        new = distinct.filter(pc.invert(pc.is_in(distinct, value_set=self.words)))
        if len(new):
            self._learn(new)
        at = pc.index_in(distinct, value_set=self.words).to_numpy()
        word = at[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int64)
        lengths = np.diff(self.ends)[word]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(self.ends[word] - upto[:-1], lengths) + np.arange(upto[-1])], upto[rows]


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _encode(tokenizer_file: str, end_id: int):
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("before", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                rows = batch.slice(i, 2048)
                ids, ends = encoder.encode(rows.column(1))
                if ids.size and ids.max() >= 1 << 16 or end_id >= 1 << 16:
                    raise ValueError("token ids are stored in 16 bits; this vocabulary has more")
                lengths = np.diff(ends) + 1
                starts = before + np.cumsum(lengths) - lengths
                before = int(before + lengths.sum())
                end = np.array([end_id], np.uint16).tobytes()
                ids = ids.astype(np.uint16)
                stored = [ids[a:b].tobytes() + end for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(stored), part, np.int32)), rows.column(0), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(stored, pa.binary())], schema=schema)

    return encode


def _cut(length: int):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # all texts are encoded; a reused Python worker need not keep their words
        pieces, held = [], 0

        def out() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*pieces, strict=True) if pieces else [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, place, stored in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                ids = np.frombuffer(stored, np.uint16)
                start = 0
                while start < len(ids):
                    offset = (place + start) % length
                    end = min(len(ids), start + length - offset)
                    piece = ids[start:end].astype("<u4").tobytes()
                    pieces.append((doc_id, start, end - start, piece, len(ids), (place + start) // length, offset))
                    held += end - start
                    start = end
                    if held >= BATCH_IDS:
                        yield out()
                        pieces, held = [], 0
        yield out()

    return cut


def packed_sequences(docs: DataFrame, tokenizer_file: str, *, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Lay the ids of all documents, each with ``end_id`` after it, end to end and cut them every ``length`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place there).  Every sequence but the last is
    full, so at most one is padded.  A null or empty text is its end id alone.  Each
    row of ``docs`` is a document of its own, also if it repeats another or has no id.
    """
    encoded = saved(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
            _encode(tokenizer_file, end_id), "part int, doc_id bigint, before bigint, doc_tokens bigint, ids binary")
    )
    # One row per partition of the first pass, so one window and a broadcast are small at any size.
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    return (
        encoded.join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("earlier") + F.col("before")).alias("place"), "ids")
        .mapInArrow(_cut(length), "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                    "sequence_id bigint, offset bigint")
    )
