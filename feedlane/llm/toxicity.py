"""Severity of abusive language by ordinal regression on words and word beginnings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.staging import staged
from feedlane.llm.words import slices, words_of

#: Labelled documents to fit on, at most so many of each label.
SAMPLE_ROWS = 4000
#: Beginnings of words, in bytes, that are features besides the words.
BEGINNINGS = (4, 5, 6)
#: Severity grades: 0 is clean.
GRADES = 4
FILTER_BITS = 20


class Severity(NamedTuple):
    """P(grade > k) = sigmoid(sum of the weights of a text's features - cuts[k])."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, evidence: np.ndarray) -> np.ndarray:
        """(text, k): the probability of a grade above k."""
        return 1 / (1 + np.exp(np.clip(self.cuts - evidence[:, None], -50, 50)))


def text_features(raw: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs; only of ``known`` (sorted) features if given."""
    words = words_of(raw, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    places = None if known is None else np.bincount(_place(known), minlength=1 << FILTER_BITS) > 0
    found = []
    for size in (0, *BEGINNINGS):
        own = slice(None) if not size else np.flatnonzero(words.ends - words.starts > size)
        value = words.hashes if not size else words.part(words.starts[own], words.starts[own] + size) ^ np.uint64(size)
        owner = doc[own]
        if known is not None:
            hit = np.flatnonzero(places[_place(value)])
            hit = hit[np.isin(value[hit], known)]
            value, owner = value[hit], owner[hit]
        found.append((owner, value))
    owner, value = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (np.diff(owner) != 0) | (value[1:] != value[:-1])
    return owner[new], value[new]


def _place(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def labelled_features(docs: DataFrame, labels: DataFrame, rows: int) -> pa.Table:
    """(toxic, features) of at most ``rows`` documents of each label, chosen by a hash of their id."""
    ids = None
    for toxic in (0, 1):
        some = (labels.filter(F.col("toxic") == toxic).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn("toxic", F.lit(toxic)))
        ids = some if ids is None else ids.unionByName(some)
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(staged(ids, "label-sample"), "doc_id")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, raw, offsets in slices(batch.column(1)):
                owner, value = text_features(raw, offsets)
                cuts = np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.ListArray.from_arrays(pa.array(cuts), pa.array(value.view(np.int64)))],
                    names=["toxic", "features"])

    return chosen.select("toxic", F.col("text").cast("string")).mapInArrow(read, "toxic int, features array<long>").toArrow()


def telling_features(toxic: np.ndarray, owner: np.ndarray, value: np.ndarray, least_z: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Features whose share among toxic texts differs from that among clean ones, and the z-score."""
    features, which = np.unique(value, return_inverse=True)
    bad = np.bincount(which, toxic[owner], len(features))
    every = np.bincount(which, minlength=len(features))
    share = toxic.mean()
    z = (bad - every * share) / np.sqrt(np.maximum(every * share * (1 - share), 1e-12))
    keep = (np.abs(z) >= least_z) & (every >= 3)
    return features[keep], z[keep]


def severity_grades(toxic: np.ndarray, abusive: np.ndarray) -> np.ndarray:
    """0 for clean texts; toxic ones in thirds by how many different abusive features they have."""
    marks = np.quantile(abusive[toxic > 0], np.arange(1, GRADES - 1) / (GRADES - 1))
    return np.where(toxic > 0, 1 + np.searchsorted(marks, abusive, "left"), 0)


def fit_grades(grades: np.ndarray, owner: np.ndarray, column: np.ndarray, n_features: int, steps: int = 800,
               penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights shared by all cuts, and the rising cuts, of the cumulative-link model (Adam)."""
    k = int(grades.max())
    rows = len(grades)
    over = (grades[:, None] > np.arange(k)).astype(float)
    x = np.concatenate((np.full(n_features, 0.1), [1.0], np.zeros(k - 1)))  # weights, first cut, log gaps
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, gaps = x[:n_features], np.exp(x[n_features + 1:])
        cuts = x[n_features] + np.concatenate(([0.0], np.cumsum(gaps)))
        evidence = np.bincount(owner, w[column], rows)
        # P(grade = g) is a difference of neighbouring sigmoids
        p = np.column_stack((np.ones(rows), 1 / (1 + np.exp(np.clip(cuts - evidence[:, None], -40, 40))), np.zeros(rows)))
        at = np.arange(rows)
        upper, lower = p[at, grades], p[at, grades + 1]
        own = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / own, lower * (1 - lower) / own
        slope = up - low
        by_cut = np.zeros((rows, k + 2))
        by_cut[at, grades] -= up
        by_cut[at, grades + 1] += low
        by_cut = by_cut[:, 1:k + 1].mean(0)
        g = np.concatenate((np.bincount(column, slope[owner], n_features) / rows - penalty * w,
                            [by_cut.sum()], gaps * np.cumsum(by_cut[::-1])[::-1][1:]))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x + 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return x[:n_features], x[n_features] + np.concatenate(([0.0], np.cumsum(np.exp(x[n_features + 1:]))))


def fit_severity(table: pa.Table) -> Severity | None:
    """The model of labelled texts; None if they have one label only or nothing tells them apart."""
    toxic = table.column("toxic").to_numpy().astype(float)
    lists = table.column("features").combine_chunks()
    owner = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy()) if len(toxic) else np.empty(0, int)
    value = lists.flatten().to_numpy().view(np.uint64)
    if not 0 < toxic.sum() < len(toxic):
        return None
    features, z = telling_features(toxic, owner, value)
    if not (z > 0).any():
        return None
    column = np.minimum(np.searchsorted(features, value), len(features) - 1)
    hit = features[column] == value
    owner, column = owner[hit], column[hit]
    grades = severity_grades(toxic, np.bincount(owner, z[column] > 0, len(toxic)))
    return Severity(features, *fit_grades(grades, owner, column, len(features)))


def score_severity(docs: DataFrame, model: Severity | None) -> DataFrame:
    """All columns of ``docs`` with the expected ``severity`` and whether it is ``toxic``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity, toxic = np.zeros(len(batch)), np.zeros(len(batch), dtype=bool)
            for row, end, raw, offsets in slices(batch.column("text")) if shared.value else ():
                owner, value = text_features(raw, offsets, shared.value.features)
                column = np.searchsorted(shared.value.features, value)
                above = shared.value.above(np.bincount(owner, shared.value.weights[column], end - row))
                severity[row:end], toxic[row:end] = above.sum(1), above[:, 0] >= 0.5
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(severity), pa.array(toxic)],
                                             names=[*batch.schema.names, "severity", "toxic"])

    kept = docs.drop("severity", "toxic").withColumn("text", F.col("text").cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{fields}, severity double, toxic boolean")


def graded_documents(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``severity`` (0 to 3, expected) and ``toxic``, learnt from ``labels``.

    The labels say only whether a text is toxic; how many different abusive words and
    word beginnings it has grades a toxic one.  At most ``rows`` texts of each label are
    used to fit, and every text is scored whole.  Null and empty texts have nothing
    abusive; repeated rows are scored alike; with labels of one kind, or none, nothing is
    toxic.  Own columns named severity or toxic are replaced.
    """
    return score_severity(docs, fit_severity(labelled_features(docs, labels, rows)))


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, severity and toxic of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return graded_documents(docs, spark.read.parquet(f"{root}/labels.parquet")).drop("text")
