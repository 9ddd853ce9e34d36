"""Secrets in texts: three exact patterns, and a small convolutional network for the rest.

The patterns find assignments, cloud access keys and long hexadecimal strings. They also label
the examples that the network learns from: it reads the characters of a candidate and around
it, and adds candidates that no pattern covers but that look like those that one does. It learns
from all documents, in parts side by side, and its threshold is set on examples held out from training.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import judged
from tillroll.llm.linear import sigmoid
from tillroll.llm.scratch import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{12,}")
KINDS = ("assign", "access", "hex", "model")

# Examples that one task trains on before the weights of all tasks are averaged, about.
PART_EXAMPLES = 20_000
PASSES, BATCH, RATE = 12, 64, 4e-3
# The least share of held-out labelled findings that the threshold must let through, and the
# probability that an added finding must have at least.
RECALL = 0.98
LEAST_PROBABILITY = 0.9

# Characters read before a candidate, of it and after it.
BEFORE, WITHIN, AFTER = 24, 40, 8
WINDOW = BEFORE + WITHIN + AFTER
EMBEDDED, WIDTH, FILTERS = 8, 5, 24
SHAPES = ((128, EMBEDDED), (WIDTH * EMBEDDED, FILTERS), (FILTERS,), (2 * FILTERS + 1,))

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the exact patterns, by start and then by kind."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Unbroken strings of 12 characters or more that hold both a digit and a letter."""
    return [m.span() for m in CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character codes around and in a candidate, each part padded with 0; non-ASCII counts as 1."""
    parts = (text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[start : min(end, start + WITHIN)].ljust(WITHIN, "\0"), text[end : end + AFTER].ljust(AFTER, "\0"))
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 128, codes, 1).astype(np.uint8)


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, the largest response of each filter inside and outside the
    candidate, and a logistic output, calibrated by ``scale`` and ``shift``."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    @classmethod
    def of(cls, weights: np.ndarray) -> CharacterNetwork:
        """The network whose parameters are views of the flat ``weights``."""
        parts = np.split(weights, np.cumsum([np.prod(shape) for shape in SHAPES])[:-1])
        return cls(*[part.reshape(shape) for part, shape in zip(parts, SHAPES)])

    def _forward(self, codes: np.ndarray):
        embedded = self.embedding[codes]
        steps = codes.shape[1] - WIDTH + 1
        patches = np.concatenate([embedded[:, k : k + steps] for k in range(WIDTH)], axis=2)
        response = np.maximum(patches @ self.filters + self.bias, 0)
        inside = slice(BEFORE, BEFORE + WITHIN - WIDTH + 1)
        at_inside = response[:, inside].argmax(axis=1) + BEFORE
        outside = response.copy()
        outside[:, inside] = -1
        at_outside = outside.argmax(axis=1)
        places = np.concatenate([at_inside, at_outside], axis=1)
        pooled = np.take_along_axis(np.concatenate([response, response], axis=2), places[:, None, :], axis=1)[:, 0]
        return patches, places, pooled, pooled @ self.output[:-1] + self.output[-1]

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(codes[at : at + 512])[3] for at in range(0, len(codes), 512)]) if len(codes) else np.zeros(0)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.logits(codes) + self.shift)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        patches, places, pooled, logit = self._forward(codes)
        error = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.output[:-1] * (pooled > 0)
        rows = np.arange(len(codes))[:, None]
        picked = patches[rows, places]
        filters = np.einsum("nfp,nf->pf", picked, back)
        to_filters, to_bias = filters[:, :FILTERS] + filters[:, FILTERS:], back.sum(axis=0)
        embedding = np.zeros_like(self.embedding)
        spread = back[:, :, None] * np.concatenate([self.filters, self.filters], axis=1).T
        for k in range(WIDTH):
            np.add.at(embedding, codes[rows, places + k], spread[:, :, k * EMBEDDED : (k + 1) * EMBEDDED])
        return [embedding, to_filters, to_bias[:FILTERS] + to_bias[FILTERS:], np.append(pooled.T @ error, error.sum())]


def starting_weights(seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    spread = (rng.normal(0, 0.5, SHAPES[0]), rng.normal(0, 0.3, SHAPES[1]), np.zeros(SHAPES[2]), np.append(rng.normal(0, 0.3, 2 * FILTERS), 0))
    return np.concatenate([w.ravel() for w in spread]).astype(np.float32)


def _codes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, column)), dtype=np.uint8).reshape(-1, WINDOW)


def _train(state: np.ndarray, steps: int, seed: int):
    """One pass of Adam over the examples of a part. ``state`` holds the weights and the running means
    of their gradients and squared gradients after ``steps``."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["codes", "secret"])
        codes, labels = _codes(part["codes"]), part["secret"].to_numpy() == 1
        own = state.copy()
        (weights, first, second), t = own, steps
        network = CharacterNetwork.of(weights)
        for some in np.array_split(np.random.default_rng(seed).permutation(len(codes)), max(1, len(codes) // BATCH)):
            t += 1
            g = np.concatenate([x.ravel() for x in network.gradients(codes[some], labels[some])])
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            weights -= RATE * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        return pd.DataFrame({"part": [part["part"].iloc[0]], "examples": [len(part)], "steps": [t], "state": [own.tobytes()]})

    return run


def _judge(network: CharacterNetwork):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"secret": batch["secret"], "logit": network.logits(_codes(batch["codes"])).astype(float)})

    return run


def train_network(examples: DataFrame) -> CharacterNetwork:
    """Train on four fifths of ``examples`` (``secret``, ``codes``); calibrate and set the threshold on the rest.

    In each pass every task trains on its own part, starting from the same weights, and the results
    are averaged by the parts' sizes.
    """
    held = F.pmod(F.xxhash64("codes"), F.lit(5)) == 0
    used = examples.where(~held)
    parts = 1 + used.count() // PART_EXAMPLES
    dealt = used.withColumn("part", F.pmod(F.xxhash64("codes", F.lit("part")), F.lit(parts)))
    weights, steps = starting_weights(), 0
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    for seed in range(PASSES):
        trained = dealt.groupBy("part").applyInPandas(_train(state, steps, seed), "part long, examples long, steps long, state binary").collect()
        if not trained:
            break
        trained.sort(key=lambda r: r["part"])
        each = np.stack([np.frombuffer(r["state"], dtype=np.float32).reshape(state.shape) for r in trained])
        state = np.average(each, axis=0, weights=[r["examples"] for r in trained]).astype(np.float32)
        steps = max(r["steps"] for r in trained)
    network = CharacterNetwork.of(state[0])
    calibrate(network, examples.where(held).mapInPandas(_judge(network), "secret int, logit double"))
    return network


def calibrate(network: CharacterNetwork, judged_examples: DataFrame) -> None:
    """Set scale, shift and threshold of ``network`` by all ``judged_examples`` (``secret``, ``logit``).

    They are counted by hundredths of the logit, so few rows are collected however many there are."""
    near = F.round(100 * F.greatest(F.lit(-35.0), F.least(F.lit(35.0), "logit"))).cast("int")
    counted = judged_examples.groupBy("secret", near.alias("near")).agg(F.count("*").alias("n"), F.min("logit").alias("least"), F.max("logit").alias("most"))
    rows = sorted(counted.collect(), key=lambda r: (r["near"], r["secret"]))
    truth, n = np.array([r["secret"] == 1 for r in rows], dtype=bool), np.array([r["n"] for r in rows], dtype=float)
    # the bounds of each step that make the threshold the stricter one
    logit = np.array([r["least"] if r["secret"] == 1 else r["most"] for r in rows])
    secrets, others = n[truth].sum(), n[~truth].sum()
    for _ in range(500 if rows else 0):  # Platt scaling, with targets short of certainty
        error = n / n.sum() * (sigmoid(network.scale * logit + network.shift) - np.where(truth, (secrets + 1) / (secrets + 2), 1 / (others + 2)))
        network.scale -= 0.05 * float((error * logit).sum())
        network.shift -= 0.05 * float(error.sum())
    chance = sigmoid(network.scale * logit + network.shift)
    order = np.argsort(chance[truth], kind="stable")
    reached = np.searchsorted(np.cumsum(n[truth][order]), int((1 - RECALL) * secrets), side="right")
    letting = float(chance[truth][order][reached]) if secrets else 1.0
    # the strictest threshold that keeps the recall, and none lower than any held-out clean text needs
    network.threshold = max(min(letting, LEAST_PROBABILITY), float(chance[~truth].max(initial=0.0)))


def _covered(spans: list[Span], places: list[tuple[int, int]]) -> list[bool]:
    """Whether each place overlaps one of ``spans``, which are sorted by start."""
    starts, furthest = [a for _, a, _ in spans], list(accumulate((b for _, _, b in spans), max))
    before = [bisect_left(starts, end) for _, end in places]
    return [n > 0 and furthest[n - 1] > start for n, (start, _) in zip(before, places)]


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text in batch["text"]:
            places = candidates(text)
            found = _covered(pattern_spans(text), places)
            out += [(int(secret), window(text, a, b).tobytes()) for (a, b), secret in zip(places, found)]
        yield pd.DataFrame(out, columns=["secret", "codes"]).astype({"secret": "int32"})


def labelled_candidates(documents: DataFrame) -> DataFrame:
    """``secret, codes``: every different candidate of all ``documents`` with its surroundings, and
    whether a pattern covers it."""
    return documents.where("text IS NOT NULL").select("text").mapInPandas(_examples, "secret int, codes binary").distinct()


def fit_network(documents: DataFrame) -> CharacterNetwork | None:
    """Fit on the candidates of all ``documents``; None if there are fewer than ten of one class."""
    examples = stored(labelled_candidates(documents), "secret-examples")
    counts = {r["secret"]: r["count"] for r in examples.groupBy("secret").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 10:
        return None
    return train_network(examples)


def _scan(network: CharacterNetwork | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pattern_spans(t or "") for t in batch["text"]]
            open_places = []
            if network is not None:
                for i, text in enumerate(batch["text"]):
                    places = candidates(text or "")
                    open_places += [(i, a, b, window(text, a, b)) for (a, b), known in zip(places, _covered(found[i], places)) if not known]
            if open_places:
                chance = network.probabilities(np.stack([p[3] for p in open_places]))
                for (i, a, b, _), p in zip(open_places, chance):
                    if p > network.threshold:
                        found[i].append(("model", a, b))
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(s, key=lambda x: (x[1], KINDS.index(x[0])))] for s in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "findings": spans})

    return run


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, findings`` for every row of ``documents`` (``doc_id``, ``text``); a finding is ``kind``,
    ``start`` and ``end`` in characters, in text order.

    Kinds ``assign``, ``access`` and ``hex`` come from the patterns, ``model`` from the network, which
    only adds. NULL and empty texts hold nothing. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(_scan(fit_network(rows)), "doc_id long, findings array<struct<kind: string, start: int, end: int>>")


def mask(text: str | None, findings: list[dict]) -> str | None:
    """``text`` with every finding replaced by its kind in brackets, overlapping ones as one."""
    if not findings:
        return text
    parts, at, kind = [], 0, ""
    for f in findings:
        if f["start"] >= at or not kind:
            parts += [text[at : f["start"]], f"[{f['kind']}]"]
            kind = f["kind"]
        at = max(at, f["end"])
    return "".join(parts) + text[at:]


def without_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` masked and all other columns kept."""
    scan = _scan(fit_network(documents))

    def masked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in scan(iter([batch])):
                yield pd.DataFrame({"text": [mask(t, f) for t, f in zip(batch["text"], found["findings"])]}, dtype=object)

    return documents.withColumn("text", judged(masked, "text", "string"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Counts per pattern, a SHA-256 of the pattern findings, and all findings as text."""
    written = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    patterns = "filter(findings, f -> f.kind <> 'model')"
    return find_secrets(documents).selectExpr(
        "doc_id",
        *(f"CAST(size(filter(findings, f -> f.kind = '{k}')) AS LONG) AS n_{k}" for k in KINDS[:3]),
        f"sha2(CAST({written.format(patterns)} AS BINARY), 256) AS base_sha256",
        f"{written.format('findings')} AS spans",
    )
