"""Language identification in two steps: the family first, then the language within it.

A text is described by the frequencies of its two- and three-byte letter sequences. Linear
support vector machines decide between every two families, and between every two languages
of the chosen family; the class that wins most of its duels is taken, margins breaking ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import judged
from tillroll.llm.linear import fit_svm, labelled_sample, margins, sigmoid

UNDETERMINED = "und"
# Labelled texts per language that the models are fitted on, at most about this many.
PER_LANGUAGE = 800
FEATURES = 4096
PIECE_BYTES = 1 << 20
# Of every so many labelled texts of a language one is held out to set the least score of a known
# language, which at most this share of a language's held-out texts may miss.
HELD_OUT = 5
MISSED = 0.005

# ISO 639-1 codes by language family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letters lower-cased, bytes of non-ASCII letters as they are, all else 0.
_FOLD = np.array([ord(chr(b).lower()) if b < 0x80 and chr(b).isalpha() else b * (b >= 0x80) for b in range(256)], dtype=np.uint32)


def letter_frequencies(text: str) -> np.ndarray:
    """Hashed counts of two- and three-byte sequences of the whole text, damped and of length 1."""
    data, counts = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), np.zeros(FEATURES)
    for at in range(0, len(data), PIECE_BYTES):
        a = _FOLD[data[at : at + PIECE_BYTES + 2]]
        two = a[:-1] * np.uint32(0x9E3779B1) + a[1:] * np.uint32(0x85EBCA6B)
        counts += np.bincount(two >> np.uint32(20), minlength=FEATURES)
        if len(a) > 2:
            counts += np.bincount((two[:-1] + a[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / (np.linalg.norm(counts) or 1.0)).astype(np.float32)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"lang": batch["lang"], "features": [letter_frequencies(t).tobytes() for t in batch["text"]]})


Duels = tuple[list[str], list[tuple[int, int]], np.ndarray]


def _duels(x: np.ndarray, labels: np.ndarray) -> Duels:
    names = sorted(set(labels.tolist()))
    pairs = list(combinations(range(len(names)), 2))
    weights = [fit_svm(x[own], labels[own] == names[a]) for a, b in pairs for own in [np.isin(labels, [names[a], names[b]])]]
    return names, pairs, np.stack(weights, axis=1) if weights else np.zeros((x.shape[1] + 1, 0))


def _winners(x: np.ndarray, duels: Duels) -> tuple[np.ndarray, np.ndarray]:
    """The winning class of each row and how clearly it won, from 0 to 1."""
    names, pairs, weights = duels
    if not pairs:
        return np.zeros(len(x), dtype=int), np.ones(len(x))
    result, points, least = margins(x, weights), np.zeros((len(x), len(names))), np.full((len(x), len(names)), np.inf)
    for k, (a, b) in enumerate(pairs):
        for own, margin in ((a, result[:, k]), (b, -result[:, k])):
            points[:, own] += (margin > 0) + 1e-3 * np.tanh(margin)
            least[:, own] = np.minimum(least[:, own], margin)
    best = points.argmax(axis=1)
    return best, sigmoid(4 * least[np.arange(len(x)), best])


Model = tuple[Duels, dict[str, Duels]]


def _sample(labelled: DataFrame, per_language: int) -> tuple[np.ndarray, np.ndarray]:
    """Described texts and their languages, in an order that is the same on every run."""
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    rows = sorted(labelled_sample(usable, "lang", per_language).mapInPandas(_described, "lang string, features binary").collect())
    x = np.stack([np.frombuffer(r["features"], dtype=np.float32) for r in rows]) if rows else np.zeros((0, FEATURES), dtype=np.float32)
    return x, np.array([r["lang"] for r in rows], dtype=object)


def _fit(x: np.ndarray, langs: np.ndarray) -> Model:
    families = np.array([FAMILY_OF.get(c, c) for c in langs], dtype=object)
    return _duels(x, families), {f: _duels(x[families == f], langs[families == f]) for f in sorted(set(families.tolist()))}


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``): whole texts, up to
    about ``per_language`` for each language."""
    return _fit(*_sample(labelled, per_language))


def _decide(x: np.ndarray, model: Model, typical: dict[str, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row and its score: how clearly it won, times, if ``typical`` texts are
    given, how much the row is like that of its language."""
    families, languages = model
    lang, score = np.empty(len(x), dtype=object), np.zeros(len(x))
    family, sure = _winners(x, families)
    for f in np.unique(family):
        here = family == f
        duels = languages[families[0][f]]
        best, clear = _winners(x[here], duels)
        lang[here] = [duels[0][b] for b in best]
        score[here] = sure[here] * clear
    if typical is not None:
        score *= [float(row @ typical[name]) for row, name in zip(x, lang)]
    return lang, score


def _predict(model: Model, typical: dict[str, np.ndarray] | None = None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                texts = [t or "" for t in part["text"]]
                lang, score = np.full(len(part), UNDETERMINED, dtype=object), np.zeros(len(part))
                lettered = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
                if lettered.any() and model[1]:
                    own = np.flatnonzero(lettered)
                    lang[own], score[own] = _decide(np.stack([letter_frequencies(texts[i]) for i in own]), model, typical)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": lang, "score": score})

    return run


def identify_languages(documents: DataFrame, labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents`` (``doc_id``, ``text``).

    Learned from ``labelled`` (``doc_id``, ``text``, ``lang``). NULL texts, texts without a letter,
    and all texts when nothing is labelled, get ``und`` with score 0. ``score`` (0 to 1) says how
    clearly the language won. Other columns are ignored; repeated rows are predicted each.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(_predict(fit_languages(labelled, per_language)), "doc_id long, lang_pred string, score double")


def in_known_language(documents: DataFrame, labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The rows of ``documents`` whose text is in some learned language, all columns kept.

    A text has to win its language clearly and be like the others in it. How much is set on
    labelled texts held out from training, so that those of every learned language stay. All
    rows are kept when nothing is labelled.
    """
    x, langs = _sample(labelled, per_language)
    if not len(x):
        return documents
    held = np.zeros(len(x), dtype=bool)
    for name in set(langs.tolist()):
        held[np.flatnonzero(langs == name)[HELD_OUT - 1 :: HELD_OUT]] = True
    model, typical = _fit(x[~held], langs[~held]), {}
    for name in set(langs.tolist()):
        mean = x[~held & (langs == name)].mean(axis=0)
        typical[name] = mean / (np.linalg.norm(mean) or 1.0)
    score = _decide(x[held], model, typical)[1] if held.any() else np.zeros(0)
    least = min((float(np.quantile(score[own], MISSED, method="lower")) for name in set(langs[held].tolist()) for own in [langs[held] == name]), default=0.0)
    # texts without a letter score 0
    return documents.where(judged(_predict(model, typical), "score", "double") >= max(least, 1e-9))
