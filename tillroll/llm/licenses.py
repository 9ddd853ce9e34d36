"""License statements in texts, found by fingerprints and confirmed by alignment.

Every template is cut into overlapping word sequences, and of each few neighbours the one with
the smallest hash is kept (winnowing). An inverted index maps those fingerprints to templates.
Where a text shares one, the template is aligned with the words around that place, allowing
for words that were added, dropped or changed within a narrow band, and reported if enough
of it is there. Words that tell a license from its relatives, such as its version, must all be.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_texts import TEMPLATES
from tillroll.llm.shingles import ALPHANUMERIC, constants, mix, word_hashes

GRAM = 3
WINNOW = 2
# Words by which a text may run ahead of a template or fall behind it.
BAND = 6
COVERAGE = 0.75


def _grams(words: np.ndarray) -> np.ndarray:
    if len(words) < GRAM:
        return np.empty(0, dtype=np.uint64)
    places, n = constants(GRAM, 5) | np.uint64(1), len(words) - GRAM + 1
    return mix(sum((words[k : k + n] * places[k] for k in range(GRAM)), np.zeros(n, dtype=np.uint64)))


Templates = Mapping[str, str | tuple[str, ...]]


def _marked_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a template, which of them stand in braces, and after which of them the next
    word has to follow at once."""
    parts = [word_hashes(part.encode(), ALPHANUMERIC)[0] for part in re.split("[{}]", text)]
    deciding = [np.full(len(words), k % 2 == 1) for k, words in enumerate(parts)]
    tied = [own & (np.arange(len(own)) < len(own) - 1) for own in deciding]
    return np.concatenate(parts), np.concatenate(deciding), np.concatenate(tied)


class LicenseIndex:
    """Winnowed fingerprints of ``templates`` (name to one or more texts) and where each stands."""

    def __init__(self, templates: Templates):
        texts = [(n, t) for n in sorted(templates) for t in ([templates[n]] if isinstance(templates[n], str) else templates[n])]
        self.names = [n for n, _ in texts]
        self.words, self.deciding, self.tied = (list(x) for x in zip(*(_marked_words(t) for _, t in texts))) if texts else ([], [], [])
        self.needed = [set(words[own].tolist()) for words, own in zip(self.words, self.deciding)]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.words):
            grams = _grams(words)
            least = {at + int(grams[at : at + WINNOW].argmin()) for at in range(max(1, len(grams) - WINNOW + 1))} if len(grams) else set()
            for at in sorted(least):
                self.places[int(grams[at])].append((t, at))
        self.prints = np.array(sorted(self.places), dtype=np.uint64)
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.prints & np.uint64(0xFFFF)] = True

    def starts(self, words: np.ndarray) -> dict[int, dict[int, None]]:
        """Per template, the places where a copy of it may begin."""
        grams, found = _grams(words), defaultdict(dict)
        near = np.flatnonzero(self.maybe[grams & np.uint64(0xFFFF)])
        for at in near[np.isin(grams[near], self.prints)]:
            for template, own in self.places[int(grams[at])]:
                found[template][int(at) - own] = None
        return found

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Matched words, first and last place, and template of every possible copy in ``words``."""
        for t, begins in self.starts(words).items():
            for begin in begins:
                if self.needed[t].issubset(words[max(0, begin - BAND) : begin + len(self.words[t]) + BAND].tolist()):
                    yield (*align(self.words[t], words, begin, self.deciding[t], self.tied[t]), t)


def align(template: np.ndarray, words: np.ndarray, begin: int, deciding: np.ndarray, tied: np.ndarray) -> tuple[int, int, int]:
    """The most template words found in order within a band around ``begin``, and the first and
    last place they take; of equal ones the shortest stretch, then the nearest to ``begin``. No
    ``deciding`` word may be missing, and none may come between a ``tied`` one and the next;
    otherwise the count is negative."""
    def worth(found: tuple[int, int, int]) -> tuple[int, int, int]:
        n, length, last = found
        return n, -length, -abs(last - length + 1 - begin)

    nothing, failed = (0, 0, 0), (-len(template) - 1, 0, 0)
    row = [nothing] * (2 * BAND + 1)
    for i in range(len(template)):
        new: list[tuple[int, int, int]] = []
        for d in range(2 * BAND + 1):
            at = begin + i + d - BAND
            options = [
                failed if tied[i] else new[-1] if new else failed if deciding[: i + 1].any() else nothing,
                failed if deciding[i] else row[d + 1] if d < 2 * BAND else failed if deciding[:i].any() else nothing,
            ]
            if 0 <= at < len(words) and words[at] == template[i] and row[d][0] >= 0:
                n, length, _ = row[d]
                first = at if n == 0 else row[d][2] - length + 1
                options.append((n + 1, at - first + 1, at))
            new.append(max(options, key=worth))
        row = new
    n, length, last = max(row, key=worth)
    return n, last - length + 1, last


def _scan(templates: Templates, coverage: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenseIndex(templates)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                words, spans = word_hashes(data, ALPHANUMERIC)
                found = list(index.matches(words))
                chars = np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80) if found else None
                taken: list[tuple[int, int]] = []  # disjoint, in order
                for n, first, last, t in sorted(found, key=lambda f: (-f[0], -f[0] / len(index.words[f[3]]), f[1], f[3])):
                    at = bisect_left(taken, (first, last))
                    free = (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or last < taken[at][0])
                    if n >= coverage * len(index.words[t]) and free:
                        taken.insert(at, (first, last))
                        start, end = int(chars[spans[0, first]]) - 1, int(chars[spans[1, last] - 1])
                        out.append((doc, index.names[t], start, end, n, n / len(index.words[t])))
            yield pd.DataFrame(out, columns=["doc_id", "license", "start", "end", "matched_words", "coverage"])

    return run


def find_licenses(documents: DataFrame, templates: Templates = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """One row per license statement found in ``documents`` (``doc_id``, ``text``): ``license``, ``start``
    and ``end`` in characters, and how many template words, and what share of them, are there.
    Of templates that match the same words, the one with most of its words there is reported.
    Words in braces in a template must all be there, those of one pair without others between.

    Case, punctuation and line breaks do not matter. A text may hold several statements, or
    the same one repeatedly; texts without one, NULL and empty texts give no row. Other columns
    are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(_scan(dict(templates), coverage), "doc_id long, license string, start long, end long, matched_words int, coverage double")
