"""Near-duplicate documents by weighted MinHash with darts (Christiani, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.linking import linked_groups
from feedlane.llm.staging import staged
from feedlane.llm.words import BASE, mix, shingles, slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Coordinates of a signature: BANDS bands of ROWS.  A pair at similarity 0.8 agrees in
#: no band with a probability of (1 - 0.8**6)**24, seven in ten thousand; at 0.5 one pair in three
#: agrees in some band.
BANDS, ROWS = 24, 6

#: Longs of 64 flags each that tell unlike sets apart before their elements are read.
FLAGS = 16

SIGNED = "doc_id long, node long, check long, size long, bands array<long>, flags array<long>, elements binary"


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """(n_sets, size) values; two sets agree in each with the chance of their weighted Jaccard.

    Element x owns the region [0, weight).  Darts hit it one after the other, at times
    that depend on x and the place alone.  Each dart belongs to one coordinate, whose
    value is the time of its first dart.  Only the early darts are thrown, as many as a
    set needs whatever its weight; sets with an empty coordinate go on for longer.
    """
    out = np.zeros((n_sets, size), np.uint64)
    total = np.bincount(sets, weights, n_sets)
    until = size * (np.log(size) + 2.5) / np.maximum(total, 1e-300)
    since = np.zeros(n_sets)
    cells = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), cells)
    level = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mix(elements[which] + level.astype(np.uint64) * np.uint64(BASE))
    room, owner = weights[which] - level, sets[which]
    while len(seed):
        keys, thrown, s, r, o, t = [], 0, seed, room, owner, np.zeros(len(seed))
        while len(s):
            some = 1 if thrown < 4 else 8 if thrown < 12 else 32
            darts = mix(s[:, None] + np.arange(thrown + 1, thrown + some + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
            times = t[:, None] + np.cumsum(-np.log(unit(darts)), axis=1)
            again = mix(darts)
            hit = (times < until[o][:, None]) & (unit(mix(again)) < r[:, None])
            row, _ = np.nonzero(hit)
            coordinate = (again[hit] % np.uint64(size)).astype(np.int64)
            keys.append((o[row] * size + coordinate).astype(np.uint64) << np.uint64(40)
                        | times[hit].view(np.uint64) >> np.uint64(23) & np.uint64((1 << 40) - 1))
            alive = times[:, -1] < until[o]
            s, r, o, t = s[alive], r[alive], o[alive], times[alive, -1]
            thrown += some
        keys = np.sort(np.concatenate(keys))
        place = (keys >> np.uint64(40)).astype(np.int64)
        first = np.concatenate(([True], np.diff(place) > 0)) if len(place) else np.empty(0, bool)
        out.reshape(-1)[place[first]] = keys[first] & np.uint64((1 << 40) - 1)
        since[:] = (out == 0).any(axis=1) & (total > 0)
        until *= 2
        more = since[owner] > 0
        seed, room, owner = seed[more], room[more], owner[more]
    return out


def weighted_shingles(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, occurrences, document); a document of fewer words is one shingle."""
    width = SHINGLE_WORDS
    found, whole = shingles(hashes, first, width)
    docs = np.repeat(np.arange(len(first) - 1), np.diff(first))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    tails = [mix(np.bitwise_xor.reduce(mix(hashes[first[d]:first[d + 1]] + np.arange(first[d + 1] - first[d], dtype=np.uint64)),
                                       keepdims=True)) for d in short]
    found = np.concatenate([found[whole], *tails])
    docs = np.concatenate([docs[whole], short])
    keys = np.sort(docs.astype(np.uint64) << np.uint64(44) | found >> np.uint64(20))
    new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.empty(0, bool)
    at = np.flatnonzero(new)
    return keys[at] & np.uint64((1 << 44) - 1), np.diff(np.append(at, len(keys))), (keys[at] >> np.uint64(44)).astype(np.int64)


def signed_documents(docs: DataFrame) -> DataFrame:
    """Per document: two hashes of its word sequence, its weight, band hashes, flags and elements.

    ``elements`` are 32-bit hashes of (shingle, occurrence), sorted, so that the plain
    Jaccard of two such sets is the weighted Jaccard of the shingles.  Each element turns one
    of the ``flags``, so those of two sets differ in no more bits than the sets in elements.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, raw, offsets in slices(batch.column(1)):
                words = words_of(raw, offsets)
                n = end - row
                x, weight, doc = weighted_shingles(words.hashes, words.first)
                signs = signatures(x, weight.astype(np.float64), doc, n, BANDS * ROWS)
                bands = np.zeros((n, BANDS), np.uint64)
                for i in range(ROWS):
                    bands = mix(bands * np.uint64(BASE) + signs[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
                owner = np.repeat(np.arange(n), np.diff(words.first))
                place = (np.arange(len(owner)) - words.first[owner]).astype(np.uint64)
                sums = [np.append(0, np.cumsum(mix(words.hashes + mix(place + np.uint64(k))))).astype(np.uint64) for k in (1, 1 << 40)]
                node, check = (mix(s[words.first[1:]] - s[words.first[:-1]]).view(np.int64) for s in sums)
                which = np.repeat(np.arange(len(x)), weight)
                turn = np.arange(len(which)) - np.repeat(np.cumsum(weight) - weight, weight)
                marks = np.sort(doc[which].astype(np.uint64) << np.uint64(32) | mix(x[which] + turn.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(32))
                cuts = np.searchsorted(marks, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
                turned = np.bincount((marks >> np.uint64(32)).astype(np.int64) * (64 * FLAGS) + (marks % np.uint64(64 * FLAGS)).astype(np.int64),
                                     minlength=n * 64 * FLAGS)
                flags = np.packbits((turned & 1).astype(np.uint8)).view(np.int64)
                elements = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer((cuts * 4).astype(np.int64)),
                                                                        pa.py_buffer(marks.astype(np.uint32))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(node), pa.array(check), pa.array(np.diff(cuts)),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * FLAGS), pa.array(flags)),
                     elements], names=["doc_id", "node", "check", "size", "bands", "flags", "elements"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNED)


def similar_pairs(pairs: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of nodes whose elements have a Jaccard similarity of ``least``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                common = len(np.intersect1d(x, y))
                keep.append(common >= least * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])

    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = staged(signed.select("node", "elements").join(needed, "node", "left_semi").dropDuplicates(["node"]), "sets")
    one, two = (sets.select(F.col("node").alias(c), F.col("elements").alias(f"of_{c}")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id, group_id and kept of every document.

    Documents with the same words in the same order are one class, named by its smallest
    doc_id.  Classes are linked where the weighted Jaccard similarity of their five-word
    shingles (each weighing as often as it occurs) is at least ``least``; a group is what
    links connect, named by its smallest doc_id.  ``kept`` marks one document per group,
    that with the group's id.  A document without words, or a null text, is like no
    other and kept; rows that repeat the kept doc_id are kept too; a null doc_id never
    names a group unless all its ids are null.  Other columns are not read.
    """
    signed = staged(signed_documents(docs), "signatures")
    told = signed.filter("size > 0")
    classes = staged(told.groupBy("node", "check").agg(F.min("doc_id").alias("class_id"), F.min("size").alias("size"),
                                                      F.first("bands").alias("bands"), F.first("flags").alias("flags")), "text-classes")
    members = classes.select(F.posexplode("bands").alias("band", "value"), "node").select(F.xxhash64("band", "value").alias("bucket"), "node")
    marks = classes.dropDuplicates(["node"]).select("node", F.struct("size", *(F.col("flags")[k].alias(f"f{k}") for k in range(FLAGS))).alias("mark"))

    def near(x: Column, y: Column) -> Column:
        differ = sum(F.bit_count(x[f"f{k}"].bitwiseXOR(y[f"f{k}"])) for k in range(FLAGS))
        return ((F.least(x["size"], y["size"]) >= least * F.greatest(x["size"], y["size"]))
                & (differ <= (x["size"] + y["size"]) * ((1 - least) / (1 + least)) + 1e-6))

    groups = linked_groups(members, near, lambda pairs: similar_pairs(pairs, told, least), marks)
    named = classes.select("node", "check", "class_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("class_id").alias("group_id"))
    named = named.join(names, "component").select("node", "check", "class_id", "group_id")
    found = told.select("doc_id", "node", "check").join(named, ["node", "check"]).select(
        "doc_id", "class_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
    alone = signed.filter("size = 0").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("group_id"), F.lit(True).alias("kept"))
    return found.unionByName(alone)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
