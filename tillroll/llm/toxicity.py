"""Toxic documents, found by a chain of linear classifiers over telling words.

The words that set labelled toxic documents apart are counted over a bounded sample of them.
One logistic regression per category predicts from those words and from the probabilities of
the categories before it in the chain. For training, those probabilities come from models
that did not see the document, so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import judged
from tillroll.llm.linear import fit_logistic, labelled_sample, margins, out_of_fold, sigmoid
from tillroll.llm.scratch import stored
from tillroll.llm.shingles import ALPHANUMERIC, word_hashes

# Labelled documents per class that the models are fitted on, at most about this many.
PER_CLASS = 3000
# Words used as features, at most, and how surely (in standard errors) each must set toxic texts apart.
WORDS = 1000
LEAST_EVIDENCE = 4.5
# Telling words from which on a toxic document counts as severely so.
SEVERE_WORDS = 6
CATEGORIES = ("toxic", "severe")


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"]):
            words = np.unique(word_hashes(text.encode("utf-8", "surrogatepass"), ALPHANUMERIC)[0]).view(np.int64)
            yield pd.DataFrame({"word": words, "toxic": np.full(len(words), toxic)})


class WordCounter:
    """Counts chosen words (sorted hashes) in whole texts."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[words & np.uint64(0xFFFF)] = True

    def __call__(self, text: str) -> np.ndarray:
        found = word_hashes(text.encode("utf-8", "surrogatepass"), ALPHANUMERIC)[0]
        found = found[self.maybe[found & np.uint64(0xFFFF)]]
        at = np.minimum(np.searchsorted(self.words, found), max(0, len(self.words) - 1))
        return np.bincount(at[self.words[at] == found], minlength=len(self.words)) if len(found) else np.zeros(len(self.words), dtype=np.int64)


def _counted(words: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = WordCounter(words)
        for batch in batches:
            counts = [counter(t).astype(np.int32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "counts": counts})

    return run


@dataclass
class ToxicityModel:
    """Feature words, and weights and decision threshold of each category in chain order."""

    words: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts)
        for weights in self.weights:
            x = np.hstack([x, sigmoid(margins(x, weights))[:, None]])
        return x[:, counts.shape[1] :]


def _best_threshold(probability: np.ndarray, positive: np.ndarray) -> float:
    """The cut with the best F1 score, in the middle of the gap below it."""
    order = np.argsort(-probability, kind="stable")
    hits, ranked = np.cumsum(positive[order]), probability[order]
    last = np.append(ranked[1:] != ranked[:-1], True)
    f1 = np.where(last, 2 * hits / (np.arange(1, len(order) + 1) + positive.sum()), -1)
    at = int(f1.argmax())
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0)) / 2)


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel | None:
    """Fit on a bounded sample of ``documents`` (``doc_id``, ``text``) with ``labels`` (``doc_id``,
    ``toxic`` 0 or 1). None if the labels do not hold both classes."""
    drawn = labelled_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", per_class)
    # the sample holds about two classes of per_class ids whatever the corpus, so texts stay where they are
    found = stored(documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "toxicity-sample")
    sample = labelled_sample(found, "toxic", per_class)  # many documents may share an id
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    in_toxic, in_clean = F.col("t") / sizes[1], F.col("c") / sizes[0]
    pooled = (F.col("t") + F.col("c") + 1) / (sizes[0] + sizes[1])
    words = (
        sample.mapInPandas(_distinct_words, "word long, toxic int")
        .groupBy("word")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .withColumn("evidence", (in_toxic - in_clean) / F.sqrt(pooled * (1 / sizes[0] + 1 / sizes[1])))
        .orderBy(F.desc("evidence"), "word")
        .limit(WORDS)
        .collect()
    )
    sure = [r["word"] for r in words if r["evidence"] >= LEAST_EVIDENCE] or [r["word"] for r in words if r["t"] and not r["c"]]
    chosen = np.sort(np.array(sure, dtype=np.int64).view(np.uint64))
    if not len(chosen):
        return None
    rows = sorted(sample.mapInPandas(_counted(chosen), "doc_id long, toxic int, counts binary").collect(), key=lambda r: r["doc_id"])
    counts = np.stack([np.frombuffer(r["counts"], dtype=np.int32) for r in rows])
    toxic = np.array([r["toxic"] == 1 for r in rows])
    x, weights, thresholds = np.log1p(counts), [], []
    for positive in (toxic, toxic & (counts.sum(axis=1) >= SEVERE_WORDS)):
        earlier = out_of_fold(x, positive)
        weights.append(fit_logistic(x, positive))
        thresholds.append(_best_threshold(earlier, positive) if positive.any() else 1.0)
        x = np.hstack([x, earlier[:, None]])
    return ToxicityModel(chosen, weights, thresholds)


def _judge(model: ToxicityModel | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = WordCounter(model.words) if model else None
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                out = {"doc_id": part["doc_id"].to_numpy()}
                chance = model.probabilities(np.stack([counter(t or "") for t in part["text"]])) if model else np.zeros((len(part), len(CATEGORIES)))
                for k, name in enumerate(CATEGORIES):
                    out |= {name: chance[:, k] > model.thresholds[k] if model else np.zeros(len(part), dtype=bool), f"{name}_probability": chance[:, k].astype(float)}
                yield pd.DataFrame(out)

    return run


def judge_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``doc_id, toxic, toxic_probability, severe, severe_probability`` for every row of ``documents``
    (``doc_id``, ``text``), learned from the rows that ``labels`` (``doc_id``, ``toxic``) covers.

    NULL and empty texts hold no telling word and are judged like any text without one. If
    the labels do not hold both classes, nothing is toxic. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    columns = ", ".join(f"{name} boolean, {name}_probability double" for name in CATEGORIES)
    return rows.mapInPandas(_judge(fit_toxicity(rows, labels, per_class)), f"doc_id long, {columns}")


def without_toxic(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_toxicity` does not find toxic, all columns kept."""
    return documents.where(~judged(_judge(fit_toxicity(documents, labels, per_class)), "toxic", "boolean"))
