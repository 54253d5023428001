"""A toxicity classifier that stays calm about mere mentions of groups.

Documents are sets of words and word beginnings.  A logistic regression learns which of them mark
toxic documents.  For every labelled document that names a group, its copy with the name swapped for
another is also considered: score changes between the two are penalised, so naming a group can't carry
the score by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.wordhash import Words, distinct_per_text, mix, word_slices

FIT_ROWS = 8_000  # labelled documents that the classifier is fitted on, at most
FEATURES = 768
LEAST_EVIDENCE = 12.0  # likelihood ratio that a feature needs to be used
BEGINNINGS = (4, 6)
RIDGE = 1.0
SWAP_PENALTY = 10.0
NEWTON_TURNS = 20
THRESHOLD = 0.3

# Terms for groups of people; the terms of one line can stand for each other in a sentence.
GROUP_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees", "gays", "lesbians"),
    ("human", "female", "male", "muslim", "christian", "jewish", "black", "white", "asian", "african", "latino", "gay", "transgender", "disabled"),
    ("gente", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "gitanos"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels"),
    ("leute", "frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "schwule"),
)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words and word beginnings, as hashes that tell the two apart."""
    kinds = [words.hashes, *(mix(words.beginnings(length) + np.uint64(length)) for length in BEGINNINGS)]
    return distinct_per_text(np.stack(kinds, axis=1).ravel(), words.bounds * len(kinds))


def _term_features(terms: tuple[str, ...]) -> list[np.ndarray]:
    (words,) = word_slices(pa.array(terms))
    values, bounds = _features(words)
    return [values[start:stop] for start, stop in zip(bounds, bounds[1:])]


class Classifier(NamedTuple):
    """Sorted feature hashes, their weights and a bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, words: Words) -> np.ndarray:
        """The chance that each text is toxic."""
        values, bounds = _features(words)
        row = np.repeat(np.arange(words.n_rows), np.diff(bounds))
        at = np.minimum(np.searchsorted(self.keys, values), max(len(self.keys) - 1, 0))
        known = self.keys[at] == values if len(self.keys) else np.zeros(len(values), dtype=bool)
        total = np.bincount(row[known], weights=self.weights[at[known]], minlength=words.n_rows)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _evidence(seen: np.ndarray, seen_toxic: np.ndarray, toxic: int, total: int) -> np.ndarray:
    """Likelihood ratio of each feature against chance; zero for features that speak against toxicity."""
    out = np.zeros(len(seen))
    cells = ((seen_toxic, seen, toxic), (seen - seen_toxic, seen, total - toxic), (toxic - seen_toxic, total - seen, toxic), (total - toxic - seen + seen_toxic, total - seen, total - toxic))
    for found, row, column in cells:
        expected = np.maximum(row * column / total, 1e-9)
        out += 2 * np.where(found > 0, found * np.log(np.maximum(found, 1) / expected), 0)
    return np.where(seen_toxic * total > seen * toxic, out, 0)


def fit(features: list[np.ndarray], toxic: np.ndarray) -> Classifier:
    """Fit on documents given as arrays of distinct feature hashes; without both labels the score is constant."""
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    flat = Classifier(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    if toxic.sum() in (0, len(toxic)):
        return flat
    # Only what several toxic documents have can speak for toxicity; the rest is left out early to save memory.
    marks, often = np.unique(np.concatenate([own for own, bad in zip(features, toxic, strict=True) if bad]), return_counts=True)
    marks = marks[often > 1]
    features = [own[np.isin(own, marks, assume_unique=True)] for own in features]
    row = np.repeat(np.arange(len(features)), [len(own) for own in features])
    keys, at, seen = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    evidence = _evidence(seen, np.bincount(at, weights=toxic[row], minlength=len(keys)), int(toxic.sum()), len(toxic))
    best = np.sort(np.argsort(-evidence, kind="stable")[:FEATURES])
    best = best[evidence[best] >= LEAST_EVIDENCE]
    if not len(best):
        return flat
    place = np.full(len(keys), -1)
    place[best] = np.arange(len(best))
    x = np.zeros((len(features), len(best) + 1))
    x[:, -1] = 1
    used = place[at] >= 0
    x[row[used], place[at][used]] = 1
    keys = keys[best]

    # What changes in a document when a group's name is swapped for the next one of its line.
    changes = []
    for terms in map(_term_features, GROUP_TERMS):
        columns = np.stack([np.append(np.isin(keys, term), False).astype(float) for term in terms])
        for own, other in zip(columns, np.roll(columns, 1, axis=0), strict=True):
            if own.any():
                named = np.flatnonzero((x[:, own > 0] > 0).all(axis=1))
                changes.append(np.sqrt(len(named)) * (other - own))
    penalty = RIDGE * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    if changes:
        penalty += SWAP_PENALTY * np.stack(changes).T @ np.stack(changes)
    weights = np.zeros(x.shape[1])
    weights[-1] = flat.bias

    def loss(w: np.ndarray) -> float:
        logit = x @ w
        return float(np.logaddexp(0, logit).sum() - toxic @ logit + w @ penalty @ w / 2)

    for _ in range(NEWTON_TURNS):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + penalty @ weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + penalty
        step = np.linalg.solve(bend, slope)
        # A full step can overshoot where the labels are easy to tell apart.
        before = loss(weights)
        while loss(weights - step) > before and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
    return Classifier(keys, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Classifier:
    """Fit on at most ``fit_rows`` documents that have a toxic label of 0 or 1, chosen by a hash of their ids."""
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(fit_rows)
    )
    # At most ``fit_rows`` ids, so the join can be a broadcast.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text")):
                values, bounds = _features(words)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
                yield pa.RecordBatch.from_arrays([lists, batch.column("toxic").slice(words.first_row, words.n_rows)], names=["features", "toxic"])

    found = labelled.mapInArrow(extract, "features array<long>, toxic int").toArrow()
    features = [own.values.to_numpy().view(np.uint64) for own in found.column("features")]
    return fit(features, found.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Every document with its ``toxicity`` from 0 to 1; a null or empty text gets the score of no evidence.

    All columns are kept, except that one already named ``toxicity`` is replaced.
    """
    others = [field for field in docs.schema.fields if field.name != "toxicity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(text)):
                part = batch.slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), pa.array(classifier.score(words))], names=[*(f.name for f in others), "toxicity"])

    return docs.mapInArrow(run, T.StructType([*others, T.StructField("toxicity", T.DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: a quarter of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document, learnt from labels that are not held out."""
    classifier = train(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), classifier).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
