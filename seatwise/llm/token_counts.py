"""Token counts of whole texts, exact for texts too long to encode in one piece.

A long text is encoded in overlapping windows.  Two neighbouring windows are spliced
where both start a token at a boundary that no merge can cross: a space after another
character, given that no vocabulary piece holds a space after another character.  If
their overlap has no such boundary, it is widened, in the end to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of more characters than this are encoded in windows of it.
WINDOW = 1 << 16
OVERLAP = 1 << 9
SPACE = "▁"


class TokenCounter:
    """Counts the tokens that a SentencePiece model gives, without added begin or end tokens."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        self.spaces_split = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def starts(self, data: bytes, first: int, last: int) -> list[int]:
        """Where in the UTF-8 ``data`` the tokens of ``data[first:last]`` begin."""
        found = self.model.encode(data[first:last].decode(), return_type="proto").pieces
        return [first + piece.begin for piece in found]

    def long_count(self, text: str, window: int = WINDOW, overlap: int = OVERLAP) -> int:
        """The token count of one text, from overlapping windows of about ``window`` bytes."""
        data = text.encode()
        if len(data) <= window or not self.spaces_split:
            return len(self.model.encode(text))
        first, last, counted_to, total = 0, _whole(data, window), 0, 0
        starts = self.starts(data, first, last)
        while last < len(data):
            wide, splice = overlap, None
            while splice is None and last - wide > counted_to:
                begin, end = _whole(data, last - wide), _whole(data, last + window)
                following = self.starts(data, begin, end)
                splice = _splice(data, starts, following, begin, last)
                wide *= 2
            if splice is None:  # no boundary in reach: this window has to grow
                last = _whole(data, last + last - first)
                starts = self.starts(data, first, last)
                continue
            total += sum(counted_to <= at < splice for at in starts)
            starts, counted_to, first, last = following, splice, begin, end
        return total + sum(at >= counted_to for at in starts)

    def counts(self, texts: list[str]) -> list[int]:
        short = [text if len(text) <= WINDOW else "" for text in texts]
        found = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [n if len(text) <= WINDOW else self.long_count(text) for n, text in zip(found, texts, strict=True)]


def _whole(data: bytes, at: int) -> int:
    """The last position up to ``at`` that does not split a character."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return min(at, len(data))


def _splice(data: bytes, left: list[int], right: list[int], first: int, last: int) -> int | None:
    """The last position inside the overlap where both windows start a token and no merge can cross."""
    common = set(left) & set(right)
    return max((p for p in common if first < p < last and data[p] == 32 and data[p - 1] != 32), default=None)


@cache
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, *, limit: int = 4096, rows_at_once: int = 256) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``model_file`` names a SentencePiece model that every executor can open.  A null
    or empty text has no bytes and no tokens.  Repeated rows and null ids are counted
    like any other row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            for i in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(i, rows_at_once)
                tokens = counter.counts([text or "" for text in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(tokens, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    counted = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text",
    ).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
