"""Packing tokenized documents into as few fixed-length training sequences as possible.

A document longer than a sequence is cut into full sequences, the shorter rest first. All
lengths are then at most one sequence long, so their histogram is small whatever the corpus,
and the packing is planned on it: large lengths are dealt into groups of equal numbers and
rounded up to the largest of their group, the fullest configurations of those few sizes are
chosen one after another, the real lengths take the places of the rounded ones, and the small
pieces fill what remains, best fit first. The plan says which ranks of each length go where;
the documents are placed by rank in parallel.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import BYTE_LETTERS, LATIN_END, Remembered
from tillroll.llm.positions import with_positions
from tillroll.llm.scratch import stored

CAPACITY = 1024
END_ID = 2
# Number of sizes that large lengths are rounded up to.
SIZES = 1000
# Lengths up to this share of a sequence are small and fill gaps.
SMALL_SHARE = 8
REMEMBERED = 250_000


class SpacedEncoder:
    """Ids of whole texts under a byte-level BPE file that puts a space before a word's token.

    Such a tokenizer always starts a new token at a single space before a visible character, so
    the text is cut there, and words and punctuation are encoded once while memory allows. Texts
    with other white space after a space, or with special tokens, are encoded whole.
    """

    # How byte-level tokenizers part words, numbers, punctuation and white space.
    SPLITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.model = self.whole.model
        self.pieces = Remembered(self._piece)
        self.first = Remembered(self._chunk)
        self.spaced = Remembered(self._after_space)

    def pack(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _after_space(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise LookupError(chunk)
        return self._chunk(" " + chunk)

    def _piece(self, piece: str) -> bytes:
        letters = "".join(map(BYTE_LETTERS.__getitem__, piece.encode()))
        return np.array([t.id for t in self.model.tokenize(letters)], dtype="<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if chunk and max(chunk) >= LATIN_END:
            return self.pack(chunk)
        return b"".join(map(self.pieces.__getitem__, self.SPLITS.findall(chunk)))

    def encode(self, text: str) -> bytes:
        self.first.trim(REMEMBERED // 10)
        self.spaced.trim(REMEMBERED)
        self.pieces.trim(REMEMBERED)
        if any(s in text for s in self.special):
            return self.pack(text)
        first, *rest = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))
        except LookupError:
            return self.pack(text)


_encoders: dict[str, SpacedEncoder] = {}


def _pieces(path: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.get(path) or _encoders.setdefault(path, SpacedEncoder(path))
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + end
                total, at = len(ids) // 4, 0
                for piece in range(-(-total // capacity)):
                    stop = at + ((total - 1) % capacity + 1 if piece == 0 else capacity)
                    out.append((doc, piece, at, stop - at, zlib.crc32(memoryview(ids)[4 * at : 4 * stop])))
                    at = stop
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


@dataclass
class Run:
    """``times`` equal sequences holding pieces of ``lengths``, with ``room`` tokens free."""

    times: int
    lengths: tuple[int, ...]
    room: int


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill one sequence best, the largest size left included."""
    largest = next(i for i, n in enumerate(left) if n)
    best: list[tuple[int, ...] | None] = [None] * (capacity + 1)
    best[sizes[largest]] = (largest,)
    for i in range(largest, len(sizes)):
        most = min(left[i] - (i == largest), capacity // sizes[i])
        for _ in range(most):
            for load in range(capacity - sizes[i], sizes[largest] - 1, -1):
                if best[load] is not None and best[load + sizes[i]] is None:
                    best[load + sizes[i]] = (*best[load], i)
        if best[capacity] is not None:
            break
    chosen = next(b for b in reversed(best) if b is not None)
    return [chosen.count(i) for i in range(len(sizes))]


def _configurations(lengths: list[int], counts: dict[int, int], capacity: int) -> list[Run]:
    """Sequences of large pieces: planned on rounded lengths, filled with the real ones."""
    total, groups, seen = sum(counts[n] for n in lengths), [], 0
    for length in sorted(lengths, reverse=True):
        at = seen * SIZES // total
        if not groups or groups[-1][0] != at:
            groups.append((at, []))
        groups[-1][1].append([length, counts[length]])
        seen += counts[length]
    stock = [g for _, g in groups]
    sizes, left, runs = [g[0][0] for g in stock], [sum(n for _, n in g) for g in stock], []
    while any(left):
        config = _fullest(sizes, left, capacity)
        times = min(left[i] // n for i, n in enumerate(config) if n)
        left = [have - times * n for have, n in zip(left, config)]
        while times:
            taken, step = [], times
            for i, n in enumerate(config):
                for entry in stock[i]:
                    if n and entry[1]:
                        used = min(n, entry[1])
                        taken.append((entry, used))
                        step = min(step, entry[1] // used)
                        n -= used
            for entry, used in taken:
                entry[1] -= step * used
            real = tuple(entry[0] for entry, used in taken for _ in range(used))
            runs.append(Run(step, real, capacity - sum(real)))
            times -= step
    return runs


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Sequences that hold ``counts[length]`` pieces of every length from 1 to ``capacity``."""
    counts = {n: c for n, c in counts.items() if c}
    full = [Run(counts[capacity], (capacity,), 0)] if capacity in counts else []
    large = [n for n in counts if capacity // SMALL_SHARE < n < capacity]
    runs = _configurations(large, counts, capacity) if large else []
    # open runs by free room; the tightest that still fits takes the next small piece
    open_runs = sorted(((r.room, k) for k, r in enumerate(runs)))
    for length in sorted((n for n in counts if n <= capacity // SMALL_SHARE and n < capacity), reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(open_runs, (length, -1))
            if at == len(open_runs):
                each = min(left, capacity // length)
                runs.append(Run(left // each, (length,) * each, capacity - each * length))
                left -= runs[-1].times * each
                bisect.insort(open_runs, (runs[-1].room, len(runs) - 1))
                continue
            room, k = open_runs.pop(at)
            run = runs[k]
            each = min(room // length, -(-left // run.times))
            used = min(run.times, left // each)
            if used < run.times:
                runs.append(Run(run.times - used, run.lengths, room))
                bisect.insort(open_runs, (room, len(runs) - 1))
            runs[k] = Run(used, run.lengths + (length,) * each, room - each * length)
            left -= used * each
            bisect.insort(open_runs, (runs[k].room, k))
    return full + runs


def _places(runs: list[Run]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, offset) in rank order."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for run in runs:
        offset = 0
        for length in run.lengths:
            places.setdefault(length, []).append((ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + run.times
            offset += length
        sequence += run.times
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def _assign(places: dict[int, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            for length in np.unique(lengths):
                own, rows = np.flatnonzero(lengths == length), places[int(length)]
                at = np.searchsorted(rows[:, 0], ranks[own], side="right") - 1
                sequence[own], offset[own] = rows[at, 1] + ranks[own] - rows[at, 0], rows[at, 2]
            yield batch.drop(columns=["rank", "piece_id"]).assign(sequence_id=sequence, offset=offset)

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of every document (``doc_id``, ``text``): ``piece``, its ``start`` and
    ``length`` in the document's ids, their ``ids_crc32``, and its ``sequence_id`` and ``offset``.

    A document's ids end with ``end_id``, so NULL and empty texts are one token long. Rows that
    repeat a ``doc_id`` are packed each. Other columns are ignored; an empty table packs into
    nothing.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(rows.mapInPandas(_pieces(tokenizer_file, capacity, end_id), columns).withColumn("piece_id", F.expr("uuid()")), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = with_positions(pieces, ["length"], "piece_id", sum(counts.values()), "rank")
    return ranked.mapInPandas(_assign(_places(plan_sequences(counts, capacity))), f"{columns}, sequence_id long, offset long")
