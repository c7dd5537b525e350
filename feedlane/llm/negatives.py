"""Hard negatives for contrastive training, by exact products of packed vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.staging import staged
from feedlane.llm.topk import best

SCALE = 256
#: Anchors searched for at once; each block reads the vectors anew.
ANCHOR_BLOCK = 4096
#: Vectors multiplied at once with as many anchors, which bounds a task's memory.
STEP = 1024
#: A double holds integers of so many bits exactly; beyond, Python's integers take over.
EXACT_BITS = 53
#: Fields of one of Python's integers, which are as wide as needed.
WIDE_FIELDS = 8


def packed_products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, several of ``others`` in each multiplication.

    Both sides are biased to be non-negative.  Each wide integer holds the same component
    of several vectors, in fields that are wide enough for a whole biased product, so one
    multiplication per anchor component serves them all and the sums never meet.  The
    biases' share is taken off at the end.
    """
    n, dims = others.shape
    if not n or not dims or not len(anchors):
        return np.zeros((len(anchors), n), np.int64)
    low_a, low_b = min(0, int(anchors.min())), min(0, int(others.min()))
    bits = ((int(anchors.max()) - low_a) * (int(others.max()) - low_b) * dims).bit_length() + 1
    fields, kind = (EXACT_BITS // bits, np.float64) if bits <= EXACT_BITS else (WIDE_FIELDS, object)
    a, b = anchors.astype(kind) - low_a, others.astype(kind) - low_b
    packs = -(-n // fields)
    wide = np.zeros((packs, dims), kind)
    for k in range(fields):
        part = b[k * packs:(k + 1) * packs]
        wide[:len(part)] += part * (1 << bits * k)
    sums = a @ wide.T
    if kind is np.float64:
        sums = sums.astype(np.int64)
    biased = np.concatenate([(sums >> bits * k) & ((1 << bits) - 1) for k in range(fields)], axis=1)[:, :n]
    # sum(a b) = sum((a - low_a)(b - low_b)) + low_a sum(b - low_b) + low_b sum(a)
    return (biased + low_a * b.sum(axis=1)[None].astype(biased.dtype)
            + low_b * (a + low_a).sum(axis=1)[:, None].astype(biased.dtype)).astype(np.int64)


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, dims, v): components floor(SCALE * x) as 64-bit integers in bytes.

    Rows with a null id or label, a null vector, or a null or non-finite component are left out.
    """

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2)
            dims = pc.fill_null(pc.list_value_length(x), 0).to_numpy()
            values = x.flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate(([0], np.cumsum(dims, dtype=np.int64)))
            bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
            whole = pa.array(bad[ends[1:]] == bad[ends[:-1]])
            keep = pc.and_(whole, pc.and_(x.is_valid(), pc.and_(batch.column(0).is_valid(), batch.column(1).is_valid())))
            integers = np.floor(SCALE * np.where(np.isfinite(values), values, 0)).astype("<i8")
            v = pa.Array.from_buffers(pa.large_binary(), len(dims), [None, pa.py_buffer(ends * 8), pa.py_buffer(integers)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(dims, pa.int32()), v.cast(pa.binary())],
                                             names=["vec_id", "label", "dims", "v"]).filter(keep)

    return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(convert, "vec_id long, label long, dims int, v binary"))


class Wanted(NamedTuple):
    """What is searched for: row i takes the ``k`` best scores from ``low`` to ``high`` with anchor ``anchor[i]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


#: Best candidates so far, in order: row of ``Wanted``, vec_id and score.
Top = tuple[np.ndarray, np.ndarray, np.ndarray]
NONE: Top = (np.empty(0, np.int64),) * 3


def search(wanted: Wanted, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, top: Top) -> Top:
    """The best candidates among ``top`` and some more vectors."""
    least = wanted.low.copy()
    full = np.flatnonzero(np.bincount(top[0], minlength=len(least)) == wanted.k)
    least[full] = top[2][np.searchsorted(top[0], full, "right") - 1]
    found = [top]
    for i in range(0, len(wanted.ids), STEP):
        near = slice(i, i + STEP)
        rows = slice(*np.searchsorted(wanted.anchor, (i, i + STEP)))
        scores = packed_products(wanted.vectors[near], vectors)
        fits = (wanted.labels[near, None] == labels[None]) == wanted.same_label
        fits &= wanted.ids[near, None] != ids[None]
        own = wanted.anchor[rows] - i
        row, at = np.nonzero(fits[own] & (scores[own] >= least[rows, None]) & (scores[own] <= wanted.high[rows, None]))
        found.append((row + rows.start, ids[at], scores[own[row], at]))
    row, vec_id, score = map(np.concatenate, zip(*found))
    keep = best(row, vec_id, score, wanted.k)
    return row[keep], vec_id[keep], score[keep]


def matrix(table: pa.Table | pa.RecordBatch, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("v").to_pylist()), "<i8").reshape(len(table), dims)


def best_matches(vectors: DataFrame, anchors: pa.Table, same_label: bool, k: int) -> DataFrame:
    """anchor_id, asked, vec_id and score: for each row of ``anchors`` the ``k`` best other vectors.

    ``anchors`` has vec_id, label, v, dims, and asked, low and high: which of the anchor's
    rows it is, and the scores it takes.  Each task keeps a running best.
    """
    wanted = {}
    for dims in set(anchors.column("dims").to_pylist()):
        rows = anchors.filter(pc.equal(anchors.column("dims"), dims)).sort_by("vec_id")
        ids, first, anchor = np.unique(rows.column("vec_id").to_numpy(), return_index=True, return_inverse=True)
        asked = rows.column("asked").to_numpy()
        wanted[dims] = asked, Wanted(ids, rows.column("label").to_numpy()[first], matrix(rows, dims)[first], anchor,
                                     rows.column("low").to_numpy(), rows.column("high").to_numpy(), same_label, k)
    shared = vectors.sparkSession.sparkContext.broadcast(wanted)

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = dict.fromkeys(shared.value, NONE)
        for batch in batches:
            for dims, (_, wanted) in shared.value.items():
                rows = batch.filter(pc.equal(batch.column("dims"), dims))
                ids, labels, v = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows, dims)
                for i in range(0, len(ids), STEP):
                    tops[dims] = search(wanted, ids[i:i + STEP], labels[i:i + STEP], v[i:i + STEP], tops[dims])
        for dims, (row, vec_id, score) in tops.items():
            asked, wanted = shared.value[dims]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (wanted.ids[wanted.anchor[row]], asked[row], vec_id, score)],
                                             names=["anchor_id", "asked", "vec_id", "score"])

    found = vectors.mapInArrow(match, "anchor_id long, asked long, vec_id long, score long").distinct()
    order = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id")
    return staged(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "best-matches")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as those of its own.

    ``vectors`` has vec_id, label and embedding; anchors are the rows where ``is_anchor``
    holds.  An anchor's positives are the rows of its label with the highest scores, a
    score being the inner product of the integer vectors.  For each positive, the
    negatives are the best rows of other labels whose score is ``low`` to ``high`` percent
    of the positive's.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Ties go to the smaller vec_id.  A vec_id names one vector; rows that repeat it
    count once.  Invalid rows (see labelled_vectors) take no part, nor do vectors of
    another dimension than the anchor's.  Scores must fit in 64 bits.  Anchors go
    through in blocks of a bounded size.
    """
    whole = staged(labelled_vectors(vectors), "labelled-vectors")
    anchors = whole.filter(is_anchor).dropDuplicates(["vec_id"])
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    limits = np.iinfo(np.int64)
    found = whole.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for i in range(blocks):
        block = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)
        every = block.select("*", F.lit(0).cast("long").alias("asked"), F.lit(limits.min).alias("low"), F.lit(limits.max).alias("high"))
        close = (best_matches(whole, every.toArrow(), True, positives)
                 .select("anchor_id", F.col("vec_id").alias("asked"), F.col("score").alias("positive_score")))
        # low% <= negative / positive <= high%, in whole numbers
        least, most = F.expr(f"-((-{low} * positive_score - pmod(-{low} * positive_score, 100)) div 100)"), F.expr(
            f"({high} * positive_score - pmod({high} * positive_score, 100)) div 100")
        each = close.join(block, close["anchor_id"] == block["vec_id"]).select(
            "vec_id", "label", "dims", "v", "asked", least.alias("low"), most.alias("high"))
        part = best_matches(whole, each.toArrow(), False, negatives).join(close, ["anchor_id", "asked"])
        found = found.unionByName(part.select("anchor_id", F.col("asked").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                                              "positive_score", F.col("score").alias("negative_score")))
    return found
