"""Numeric descriptions of whole texts for the classifiers: shape statistics and hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from seatwise.llm.hashing import mix, text_blocks, word_bounds, word_hashes

_BYTES = np.arange(256)
#: Byte classes whose share of a text is a feature; bytes from 0x80 on belong to letters outside ASCII.
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": ((_BYTES >= 97) & (_BYTES <= 122)),
    "other_letters": _BYTES >= 128,
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "white": np.isin(_BYTES, [32, *range(9, 14)]),
    "line_ends": _BYTES == 10,
    "sentence_ends": np.isin(_BYTES, [ord(c) for c in ".?!"]),
    "symbols": np.isin(_BYTES, [ord(c) for c in "#$%&*+/<=>@\\^_`{|}~"]),
    "exclamations": _BYTES == ord("!"),
    "bars": _BYTES == ord("|"),
}
SHAPE = (*_CLASSES, "log_words", "word_length", "long_words", "repeated_next", "distinct_words", "distinct_pairs")


def text_shapes(texts: pa.Array) -> np.ndarray:
    """One row of ``SHAPE`` features per text; a null or empty text has zeros."""
    out = np.zeros((len(texts), len(SHAPE)))
    for first, data, offsets in text_blocks(texts):
        size = np.maximum(np.diff(offsets), 1)
        here = out[first : first + len(size)]
        for k, members in enumerate(_CLASSES.values()):
            sums = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
            here[:, k] = np.diff(sums[offsets]) / size
        starts, ends, _ = word_bounds(data, offsets)
        words, rows = word_hashes(data, offsets)
        counts = np.diff(rows)
        some = np.maximum(counts, 1)

        def share(values: np.ndarray, rows=rows, some=some) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[rows]) / some

        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        pairs = mix(words * np.uint64(3) + np.roll(words, 1))
        k = len(_CLASSES)
        here[:, k] = np.log1p(counts)
        here[:, k + 1] = share(ends - starts)
        here[:, k + 2] = share(ends - starts > 12)
        here[:, k + 3] = share(same)
        for i, n in enumerate(counts):
            if n:
                own = slice(rows[i], rows[i + 1])
                here[i, k + 4] = len(np.unique(words[own])) / n
                here[i, k + 5] = len(np.unique(pairs[own])) / n
    return out


def word_buckets(texts: pa.Array, bits: int, stems: tuple[int, ...] = (4, 5)) -> Iterator[np.ndarray]:
    """The distinct hash buckets of each text's words and of their first few bytes, sorted."""
    for _, data, offsets in text_blocks(texts):
        words, rows = word_hashes(data, offsets, stems)
        buckets = (words >> np.uint64(64 - bits)).astype(np.int32)
        for i in range(len(rows) - 1):
            yield np.unique(buckets[rows[i] : rows[i + 1]])
