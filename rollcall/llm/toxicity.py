"""Toxicity scores from subword embeddings.

A text is the bag of its character n-grams. Their embeddings, one per hash slot, are averaged and
go through a linear softmax; embeddings and softmax are trained together. A misspelt or inflected
insult shares most n-grams with the known one, so it scores high without ever having been seen.
A word repeated in a row counts once, so that one word cannot make up the whole average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import HashedTexts, text_slices

SLOT_BITS = 18
DIMENSIONS = 8
NGRAM_SIZES = (4, 5, 6)
#: Zero vectors averaged in with each text, so that a short text needs more than a chance n-gram.
NEUTRAL_NGRAMS = 400

#: Labelled rows of each class that the model is fitted on, at most. Scoring has no such bounds.
SAMPLE_TOXIC_ROWS, SAMPLE_CLEAN_ROWS = 2000, 4000

EPOCHS = 4
BATCH = 32
RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each n-gram slot's pull towards "toxic", and the bias of an empty text."""

    pull: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic, between 0 and 1."""
        found = [self._slice_scores(part) for part in text_slices(texts)]
        return np.concatenate(found) if found else np.zeros(0)

    def _slice_scores(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for slots, first in _ngram_slots(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.pull[slots], dtype=np.float64)])
            total += np.diff(sums[first])
            count += np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / (count + NEUTRAL_NGRAMS) + self.bias, -500, 500)))


def _ngram_slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the slots of all n-grams, and where each text's begin."""
    hashed = HashedTexts(texts)
    hashed.blank_repeats()
    for n in NGRAM_SIZES:
        ngrams, first = hashed.ngrams(n)
        yield (ngrams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS), first


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct slots and their weights in its average."""
    bags = []
    for part in text_slices(texts):
        sizes = list(_ngram_slots(part))
        for i in range(len(part)):
            slots = np.concatenate([s[first[i] : first[i + 1]] for s, first in sizes]).astype(np.int32)
            distinct, counts = np.unique(slots, return_counts=True)
            bags.append((distinct, (counts / (len(slots) + NEUTRAL_NGRAMS)).astype(np.float32)))
    return bags


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Train embeddings and softmax together by stochastic gradient descent with per-weight rates.

    Without examples of both classes there is nothing to tell apart: every text then scores the
    share of toxic examples, 0 if there are none.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), 500.0 if len(toxic) and toxic[0] else -500.0)
    bags = _bags(texts)
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (1 << SLOT_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2)
    seen_e, seen_w = np.full(embeddings.shape, 1e-10, np.float32), np.full(weights.shape, 1e-10)
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            slots, column = np.unique(np.concatenate([bags[i][0] for i in rows]), return_inverse=True)
            bag = np.zeros((len(rows), len(slots)), np.float32)
            bag[np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows]), column] = np.concatenate([bags[i][1] for i in rows])
            average = bag @ embeddings[slots]
            logits = average @ weights + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            error /= len(rows)
            step_e, step_w = bag.T @ (error @ weights.T), average.T @ error
            seen_e[slots] += step_e**2
            seen_w += step_w**2
            embeddings[slots] -= RATE * step_e / np.sqrt(seen_e[slots])
            weights -= (RATE * step_w / np.sqrt(seen_w)).astype(np.float32)
            bias -= RATE * error.sum(axis=0)
    return ToxicityModel((embeddings @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents (``doc_id``, ``text``) whose ``labels`` say ``toxic`` 0 or 1.

    The sample is bounded by ``SAMPLE_TOXIC_ROWS`` and ``SAMPLE_CLEAN_ROWS``, which count documents that there
    are, and chosen by a hash of ``doc_id``, so that reruns fit the same model. Its texts are taken whole. A
    document labelled twice counts as toxic if any label says so; null labels and null texts are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.where("text IS NOT NULL").select("doc_id", "text")
    known = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    bounds = {"toxic >= 1": SAMPLE_TOXIC_ROWS, "toxic < 1": SAMPLE_CLEAN_ROWS}
    chosen = [known.where(test).orderBy(*order).limit(rows) for test, rows in bounds.items()]
    # the chosen ids are bounded by the two limits, so they may be sent to every task
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max((F.col("toxic") >= 1).cast("int")).alias("toxic"))
    rows = sample.toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def score(documents: DataFrame, model: ToxicityModel, output: str = "toxicity") -> DataFrame:
    """The documents with the probability that their whole ``text`` is toxic in column ``output``.

    Null and empty texts score as an average of no n-grams, which is below 0.5 unless the training
    sample says otherwise. Rows are scored one by one: repeated rows score alike, and an existing
    column named ``output`` is replaced.
    """

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts), pa.float64())

    return documents.withColumn(output, toxicity("text"))
