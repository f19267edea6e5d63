"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and their first four and five bytes, lower-cased
and hashed, so that inflected and compounded insults share a term.  Besides a weight
for each term, the machine has a short vector for each; the products of two terms'
vectors are the weights of their pair, which tells an insult beside the mention of a
group from either alone.

The model is fitted on the driver to a sample of labelled texts whose size is a
parameter; its terms are those of the sample that tell the classes apart best.
Scoring is one pass over all texts.  Null and empty texts have no terms and get the
model's base rate; without any labelled text that is 0.25.  Repeated rows get equal
scores, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.arrow_text import LETTERS_DIGITS, LOWER, PrefixHashes, flat, slices, word_spans

#: Labelled texts that the model is fitted to, terms it keeps, and numbers in a term's vector.
SAMPLE_ROWS, TERMS, FACTORS = 12_000, 1024, 8

#: Terms are hashed to so many bits.
_BITS = 20


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of all texts of a slice, and the number of the text that each is from."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, LETTERS_DIGITS)
    hashes, owner = PrefixHashes.of_bytes(data), np.repeat(np.arange(len(column)), np.diff(first))
    kinds = [hashes(starts, np.minimum(ends, starts + size)) for size in (4, 5)] + [hashes(starts, ends)]
    return (np.concatenate(kinds) >> np.uint64(64 - _BITS)).astype(np.int64), np.tile(owner, len(kinds))


@dataclass
class FactorizationMachine:
    """``slots`` gives a hashed term's row in ``weights`` and ``factors``, or the last row, which is zero."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def present(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and model term of each different term of each text."""
        terms, owner = hashed_terms(column)
        slots = self.slots[terms]
        known = slots < len(self.weights) - 1
        return np.divmod(np.unique(owner[known] * len(self.weights) + slots[known]), len(self.weights))

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the label for each text."""
        texts, terms = self.present(column)
        margin = self.bias + np.bincount(texts, self.weights[terms], len(column))
        for factor in self.factors.T:
            values = factor[terms]
            margin += (np.bincount(texts, values, len(column)) ** 2 - np.bincount(texts, values**2, len(column))) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _select(terms: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The terms whose shares of labelled and other texts differ most, measured in standard errors."""
    if not terms:
        return np.zeros(0, np.int64)
    toxic, clean = (
        np.bincount(np.concatenate([t for t, y in zip(terms, labels, strict=True) if y == side] or [[0]]).astype(np.int64), minlength=1 << _BITS)
        for side in (1, 0)
    )
    n_toxic, n_clean = max(1, labels.sum()), max(1, len(labels) - labels.sum())
    share = (toxic + clean + 1) / (len(labels) + 2)
    contrast = np.abs(toxic / n_toxic - clean / n_clean) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    contrast[toxic + clean < min(5, len(labels))] = 0
    best = np.argsort(-contrast, kind="stable")[:most]
    return best[contrast[best] > 0]


def fit(terms: list[np.ndarray], labels: np.ndarray, most: int = TERMS, factors: int = FACTORS, epochs: int = 40) -> FactorizationMachine:
    """Fit by mini-batches with Adam to the logistic loss; ``terms`` holds each text's different hashed terms."""
    chosen = _select(terms, labels, most)
    slots = np.full(1 << _BITS, len(chosen), np.int64)
    slots[chosen] = np.arange(len(chosen))
    rows = np.zeros((len(terms), len(chosen) + 1), np.float32)
    for row, own in zip(rows, terms, strict=True):
        row[slots[own]] = 1
    rows[:, -1] = 0

    random = np.random.default_rng(7)
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    state = {
        "bias": np.array([np.log(prior / (1 - prior))], np.float32),
        "weights": np.zeros(len(chosen) + 1, np.float32),
        "factors": random.normal(0, 0.1, (len(chosen) + 1, factors)).astype(np.float32),
    }
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in state.items()}
    step = 0
    for _ in range(epochs if len(chosen) else 0):
        order = random.permutation(len(rows))
        for begin in range(0, len(rows), 512):
            x, y = rows[order[begin : begin + 512]], labels[order[begin : begin + 512]]
            sums = x @ state["factors"]
            margin = state["bias"] + x @ state["weights"] + (sums**2 - x @ state["factors"] ** 2).sum(1) / 2
            error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)).astype(np.float32)
            slopes = {
                "bias": error.sum(keepdims=True),
                "weights": error @ x + 3e-4 * state["weights"],
                "factors": x.T @ (error[:, None] * sums) - (error @ x)[:, None] * state["factors"] + 1e-2 * state["factors"],
            }
            step += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                state[name] -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    state["weights"][-1], state["factors"][-1] = 0, 0
    return FactorizationMachine(float(state["bias"][0]), slots, state["weights"].astype(float), state["factors"].astype(float))


def fit_documents(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id", text_column: str = "text", most: int = SAMPLE_ROWS
) -> FactorizationMachine:
    """Fit to at most ``most`` of the labelled documents, chosen by a hash of their ids.

    ``labels`` has the ids and 0 or 1 in ``label``; of several labels of an id the largest counts.
    """
    labels = labels.select(F.col(id_column).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, owner = hashed_terms(batch.column("text"))
            texts, terms = np.divmod(np.unique((owner << _BITS) | terms), 1 << _BITS)
            packed = np.split(terms.astype(np.int32), np.searchsorted(texts, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x.tobytes() for x in packed], pa.binary())], ["label", "terms"])

    found = sample.mapInArrow(extract, "label int, terms binary").toArrow()
    order = sorted(range(found.num_rows), key=lambda i: (found["terms"][i].as_py(), found["label"][i].as_py()))[:most]
    labels_ = np.array([found["label"][i].as_py() for i in order], np.int64)
    return fit([np.frombuffer(found["terms"][i].as_py(), np.int32) for i in order], labels_)


def score_documents(docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    picked = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shipped.value.score(batch.column("text")))], ["doc_id", "score"])

    return picked.mapInArrow(judge, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, score double")
