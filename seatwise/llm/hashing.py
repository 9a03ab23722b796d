"""Word and shingle hashes of whole texts, computed on the UTF-8 bytes of an Arrow column.

Words are runs of bytes other than space and U+0009 to U+000D, with A-Z taken as a-z.
All separators are single bytes, so the work needs no decoding and no Python string
per word; a block of texts is hashed with a handful of numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes (a longer text is a block of its own).
BLOCK_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    values = mix((codes + np.uint64(1)) * _MULTIPLIER)
    values[_WHITE] = 0
    return values


_LETTERS = _letters()
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES)
        for_power, for_inverse = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
        for_power[0] = for_inverse[0] = 1
        _powers, _inverses = np.cumprod(for_power), np.cumprod(for_inverse)
    return _powers, _inverses


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` for blocks of consecutive texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the word offsets of each text."""
    inside = ~_WHITE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and the word offsets of each text.

    With ``stems``, hashes have a second axis: the word, then its first so many
    bytes for each entry of ``stems``.
    """
    starts, ends, rows = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros((0, 1 + len(stems)) if stems else 0, np.uint64), rows
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers[: len(data)], out=sums[1:])
    before, scale = sums[starts], inverses[starts]
    words = mix((sums[ends] - before) * scale)
    if not stems:
        return words, rows
    cut = [mix((sums[np.minimum(ends, starts + n)] - before) * scale + np.uint64(n)) for n in stems]
    return np.stack([words, *cut], axis=1), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word shingles and their offsets per text.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.  Repeated shingles stay in.
    """
    counts = np.diff(rows)
    end = np.repeat(rows[1:], counts)
    at = np.arange(len(words))
    total = np.repeat(np.minimum(counts, width).astype(np.uint64), counts) * _MULTIPLIER
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    factor = np.uint64(1)
    for j in range(width):
        factor = np.uint64((int(factor) * 0xD1342543DE82EF95 + 2) & 0xFFFFFFFFFFFFFFFF) | np.uint64(1)
        total += np.where(at + j < end, padded[j : j + len(words)] * factor, np.uint64(0))
    whole = np.repeat(counts < width, counts) & (at == np.repeat(rows[:-1], counts))
    valid = np.flatnonzero((at + width <= end) | whole)
    return mix(total[valid]), np.searchsorted(valid, rows)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, offsets in text_blocks(texts):
        shingles, rows = shingle_hashes(*word_hashes(data, offsets), width)
        for i in range(len(rows) - 1):
            yield np.unique(shingles[rows[i] : rows[i + 1]])
