"""Hashed word shingles and minwise signatures of texts, computed on whole byte arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Each word gets a
64-bit polynomial hash from prefix sums over the text, so no Python object per word is made;
a shingle hashes its words' hashes in order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 8
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=_U) + _U(seed << 20)) * _U(0x9E3779B97F4A7C15))


_BYTE = constants(256, 1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, dtype=np.int8)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = 0
# Words of letters and digits only: every other ASCII character parts them too.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)], dtype=np.int8)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, dtype=_U), np.full(size, _INVERSE, dtype=_U)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hash_piece(piece: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = np.zeros(len(piece) + 2, dtype=np.int8)
    word[1:-1] = is_word[piece]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(18, int(len(piece)).bit_length()))
    sums = np.zeros(len(piece) + 1, dtype=_U)
    np.cumsum(_BYTE[piece] * up[: len(piece)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.stack([starts, ends])


def word_hashes(data: bytes, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data`` and their start and end offsets (two rows), read in
    pieces cut between words. ``is_word`` says which bytes are part of a word."""
    whole, hashes, spans, at = np.frombuffer(data, dtype=np.uint8), [], [], 0
    while at < len(whole):
        end = min(at + PIECE_BYTES, len(whole))
        while end < len(whole) and is_word[whole[end]]:
            gap = np.flatnonzero(is_word[whole[end : end + PIECE_BYTES]] == 0)
            end = end + int(gap[0]) if len(gap) else min(end + PIECE_BYTES, len(whole))
        found, edges = _hash_piece(whole[at:end], is_word)
        hashes.append(found)
        spans.append(edges + at)
        at = end
    if not hashes:
        return np.empty(0, _U), np.empty((2, 0), np.int64)
    return np.concatenate(hashes), np.concatenate(spans, axis=1)


@lru_cache(maxsize=4)
def _places(width: int) -> np.ndarray:
    return constants(width, 2) | _U(1)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashed shingles of ``width`` words, sorted; a shorter text is one shingle."""
    n = min(width, len(words))
    if n == 0:
        return np.empty(0, _U)
    places = _places(width)
    total = np.full(len(words) - n + 1, n, dtype=_U)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * places[k]
    total = mix(total)
    total.sort()
    new = np.ones(len(total), dtype=bool)
    np.not_equal(total[1:], total[:-1], out=new[1:])
    return total[new]


def shingle_sets(texts: list[str | None], width: int):
    """Yield each text's sorted array of distinct hashed shingles, hashing short texts together."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        group.append(data)
        size += len(data) + 1
        if size >= PIECE_BYTES:
            yield from _sets(group, width)
            group, size = [], 0
    yield from _sets(group, width)


def _sets(group: list[bytes], width: int):
    hashes, spans = word_hashes(b"\n".join(group))
    ends = np.cumsum([len(g) + 1 for g in group]) if group else []
    cuts = np.searchsorted(spans[0], ends)
    first = 0
    for cut in cuts:
        yield shingles(hashes[first:cut], width)
        first = cut


class MinHasher:
    """Minima of ``size`` universal hash functions x -> (a x + b) mod 2^64, kept to 32 bits."""

    def __init__(self, size: int):
        self.a = (constants(size, 3) | _U(1))[:, None]
        self.b = constants(size, 4)[:, None]
        self.room = np.empty((size, 1024), dtype=_U)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        least = np.full(len(self.a), np.iinfo(np.uint64).max, dtype=_U)
        for at in range(0, len(values), 1024):
            part = values[at : at + 1024]
            room = self.room[:, : len(part)]
            np.multiply(self.a, part, out=room)
            room += self.b
            np.minimum(least, room.min(axis=1), out=least)
        return (least >> _U(32)).astype(np.uint32)
