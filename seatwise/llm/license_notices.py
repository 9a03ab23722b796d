"""Finds license notices in texts, small misspellings and rewordings included.

A notice that may have ``k`` edits is cut into ``k + 1`` pieces; wherever it occurs, at
least one piece stands unchanged.  One pass over a text finds all pieces of all notices.
Only around them is the whole notice matched with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices by the license they name.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_AN_EDIT = 12

#: Other bytes than 0-9, A-Z, a-z and those of non-ASCII characters separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

MATCH = "struct<label string, notice string, edits int, first_word bigint, words int, found string>"


class NoticeFinder:
    """All notices of a table, searched together."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.notices, self.edits, self.patterns = notices, [], []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, _) in enumerate(notices):
            edits = len(notice) // CHARACTERS_AN_EDIT
            self.edits.append(edits)
            self.patterns.append(regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice)}){{e<={edits}}}(?= )"))
            spaced = f" {notice} "
            cuts = np.linspace(0, len(spaced), edits + 2).astype(int).tolist()
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                seeds.setdefault(spaced[a:b], []).append((number, b))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, places)
        self.seeds.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[tuple]]:
        """The number of words in a text, and its notices by place."""
        words = text.translate(_WORD_BYTES).split(b" ")
        words = [word for word in words if word]
        plain = f" {b' '.join(words).decode()} "
        places: dict[int, set[int]] = {}
        for last, seeds in self.seeds.iter(plain):
            for number, length in seeds:
                places.setdefault(number, set()).add(last + 1 - length)
        found = {match for number, starts in places.items() for match in self._verify(plain, number, sorted(starts))}
        matches, at, word = [], 0, -1
        for start, end, number, edits in sorted(found):
            word, at = word + plain.count(" ", at, start), start
            notice, label = self.notices[number]
            matches.append((label, notice, edits, word, plain.count(" ", start, end) + 1, plain[start:end]))
        return len(words), matches

    def _verify(self, plain: str, number: int, starts: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Places of a notice, given where it would start (with the space before it) by its unchanged pieces."""
        notice, edits = self.notices[number][0], self.edits[number]
        exact = [start for start in starts if start >= 0 and plain.startswith(f" {notice} ", start)]
        for start in exact:
            yield start + 1, start + 1 + len(notice), number, 0
        if not edits:
            return
        exact_starts, covered = np.array(exact, np.int64), -len(notice)
        for start in starts:
            near = np.searchsorted(exact_starts, start - len(notice))
            if start <= covered or near < len(exact_starts) and exact_starts[near] < start + len(notice):
                continue  # part of a place that is known
            first = max(0, start - edits)
            match = self.patterns[number].search(plain[first : start + len(notice) + 2 + edits])
            if match:
                covered = first + match.end()
                yield first + match.start(), covered, number, sum(match.fuzzy_counts)


@cache
def _finder(notices: tuple[tuple[str, str], ...]) -> NoticeFinder:
    return NoticeFinder(notices)


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` of every row of ``docs(doc_id, text)``.

    ``notices`` maps the wording of a notice, in lower-case words with single spaces, to its label.
    A match has the ``label``, the ``notice`` meant, the number of ``edits``, the place of
    its ``first_word`` (from 0) and number of ``words``, and the text ``found`` there.
    Words are runs of digits, ASCII letters and non-ASCII characters, whatever stands
    between them; case counts for non-ASCII letters only.  Every place with the exact
    words is a match.  A place with edits, one for every 12 characters at most, is one if it does not
    overlap with another of the same notice.

    A null text is empty and has no words.  Null ids and repeated rows are served like
    any other row.  A text is searched whole, so memory follows the longest text.
    """
    table = tuple((NOTICES if notices is None else notices).items())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(table)
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                found = [finder.find(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in part.column(1)]
                counts, matches = zip(*found, strict=True)
                offsets = np.cumsum([0, *map(len, matches)])
                columns = list(zip(*[m for one in matches for m in one], strict=True)) or [()] * 6
                kinds = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.string())
                names = ("label", "notice", "edits", "first_word", "words", "found")
                structs = pa.StructArray.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)],
                    names=["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        search, f"doc_id bigint, n_words bigint, matches array<{MATCH}>")
