"""Byte-pair encoding of whole documents and back, cut at boundaries that no token can cross.

A text is cut at spaces first; white space never lies inside a token of the tokenizers handled
here. Each distinct chunk is normalised and split as the tokenizer's file says, and every
piece is cut again between two symbols that stand side by side in no vocabulary token: no
merge can ever join them, so the fragments are encoded on their own and their ids
concatenated. Chunks repeat, so their ids are remembered while memory allows.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct chunks remembered per worker; beyond this the ones not met again are forgotten.
REMEMBERED = 250_000
# Letters up to here are composed and lower-cased alike by Python and the tokenizers library.
LATIN_END = "\u0250"
# Characters encoded before a result batch is handed to Spark.
BATCH_CHARS = 1 << 21


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the others in order from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


BYTE_LETTERS = _byte_letters()


class Remembered(dict):
    """Values of ``make`` by key, kept while keys recur."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def trim(self, limit: int) -> None:
        if len(self) > limit:
            self.older = dict(self)
            self.clear()


class BoundaryEncoder:
    """Encodes and decodes as the ``tokenizers`` file at ``path`` does, without special tokens
    added, for byte-level BPE files that end words with a suffix and drop white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.whole = Tokenizer.from_file(path)
        self.final = models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix)
        self.inner = models.BPE(model["vocab"], merges)
        self.joined = {pair for token in model["vocab"] for pair in pairwise(token.removesuffix(self.suffix))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in self.whole.get_vocab(with_added_tokens=True).items()}
        self.splits = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.known = Remembered(self.chunk_ids)

    def pieces(self, chunk: str) -> list[str]:
        """``chunk`` normalised and split, each piece written in the byte-level alphabet."""
        if chunk.isascii() and chunk.isprintable():
            return self.splits.findall(chunk.lower())
        if max(chunk) < LATIN_END:
            return ["".join(map(BYTE_LETTERS.__getitem__, p.encode())) for p in self.splits.findall(unicodedata.normalize("NFC", chunk).lower())]
        return [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(chunk))]

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut between symbols that are neighbours in no vocabulary token."""
        cuts = [0, *(i for i, pair in enumerate(pairwise(piece), 1) if pair not in self.joined), len(piece)]
        return [piece[a:b] for a, b in pairwise(cuts)]

    def chunk_ids(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(chunk):
            *inner, last = self.fragments(piece)
            for fragment in inner:
                ids.extend(t.id for t in self.inner.tokenize(fragment))
            ids.extend(t.id for t in self.final.tokenize(last))
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed 32-bit integers."""
        self.known.trim(REMEMBERED)
        if self.special_pattern is None or not any(s in text for s in self.special):
            return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))
        return b"".join(
            np.int32(self.special[part]).tobytes() if part in self.special else b"".join(map(self.known.__getitem__, part.replace("\n", " ").split(" ")))
            for part in self.special_pattern.split(text)
        )

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, as a tokenizer without a decoder writes them."""
        return " ".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, BoundaryEncoder] = {}


def encoder(path: str) -> BoundaryEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = BoundaryEncoder(path)
    return _encoders[path]


def lists(flat: list[bytes]) -> pa.ListArray:
    """Packed 32-bit integers as one Arrow list per entry."""
    ends = np.cumsum([0, *(len(x) // 4 for x in flat)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(flat), dtype=np.int32)))


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)

        def made(docs, ids, texts):
            return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), lists(ids), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

        for batch in batches:
            docs, ids, texts, size = [], [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                packed = own.encode(text.as_py() or "")
                docs.append(doc.as_py())
                ids.append(packed)
                texts.append(own.decode(np.frombuffer(packed, dtype=np.int32).tolist()))
                size += len(packed)
                if size >= BATCH_CHARS:
                    yield made(docs, ids, texts)
                    docs, ids, texts, size = [], [], [], 0
            yield made(docs, ids, texts)

    return run


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``documents`` (``doc_id``, ``text``): the ids of
    the whole text and the text that those ids decode to.

    NULL and empty texts have no ids and decode to the empty text. Repeated rows are encoded
    each; other columns are ignored. ``tokenizer_file`` must exist on every worker.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_encode(tokenizer_file), "doc_id long, ids array<int>, decoded string")


def token_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Length and SHA-256 of each document's ids and decoded text, to compare tokenizations."""
    return encode_documents(documents, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
