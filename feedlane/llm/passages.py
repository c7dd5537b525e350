"""Remove passages that repeat across documents, by sliding runs of sentences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.staging import staged
from feedlane.llm.words import Words, slices, words_of

#: A run holds as many sentences as it takes to have so many words,
RUN_WORDS = 13
#: ... and so many at least; one sentence alone is no passage.
SEVERAL = 2

ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
IS_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))


def sentences(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every sentence; together they cover all bytes.

    A sentence ends with a line, or with . ! or ? before white space.
    """
    after = np.append(IS_SPACE[raw[1:]], True) if len(raw) else np.empty(0, bool)
    ends = np.flatnonzero((ENDS_SENTENCE[raw] & after) | (raw == ord("\n"))) + 1
    return np.unique(np.concatenate((ends[ends < len(raw)], offsets[:-1][np.diff(offsets) > 0])))


def runs(words: Words, starts: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first sentence, sentence after the last, hash) of the shortest runs from each sentence on and up to each.

    A run has ``least`` words and SEVERAL sentences with words.  Those from each sentence on
    leave the end of a passage open where less than a run is left; the one up to its last
    sentence covers that.
    """
    bounds = np.append(starts, offsets[-1])
    first = np.searchsorted(words.starts, bounds)
    told = np.flatnonzero(np.diff(first) > 0)
    begin, end, doc = first[told], first[told + 1], np.searchsorted(offsets, starts[told], "right")
    each = np.arange(len(told))
    last = np.maximum(np.searchsorted(end, begin + least), each + SEVERAL - 1)
    on = each[last < len(told)]
    on = on[doc[last[on]] == doc[on]]
    back = np.minimum(np.searchsorted(begin, end - least, "right") - 1, each - SEVERAL + 1)
    upto = each[back >= 0]
    upto = upto[(doc[back[upto]] == doc[upto]) & (last[back[upto]] != upto)]
    a, z = np.concatenate((on, back[upto])), np.concatenate((last[on], upto))
    order = np.argsort(a, kind="stable")
    a, z = a[order], z[order]
    return told[a], told[z] + 1, words.run(begin[a], end[z])


def sentence_runs(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, text_key, first, sentences, run): every run of every document."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy()
            for row, end, raw, offsets in slices(batch.column(2)):
                starts = sentences(raw, offsets)
                begin, after, value = runs(words_of(raw, offsets), starts, offsets, least)
                doc = np.searchsorted(offsets, starts[begin], "right") - 1
                own = begin - np.searchsorted(starts, offsets[doc])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end].take(pa.array(doc)), pa.array(keys[row:end][doc]), pa.array(own.astype(np.int32)),
                     pa.array((after - begin).astype(np.int32)), pa.array(value.view(np.int64))],
                    names=["doc_id", "text_key", "first", "sentences", "run"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        read, "doc_id long, text_key long, first int, sentences int, run long")


def without_sentences(docs: DataFrame) -> DataFrame:
    """Cut the sentences numbered in ``cut`` out of each text; counts all and cut ones."""

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for text, cut in zip(batch.column(1), batch.column(2)):
                raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
                starts = sentences(raw, np.array([0, len(raw)]))
                total.append(len(starts))
                cut = np.unique(cut.values.to_numpy()) if cut.is_valid else []
                gone.append(len(cut))
                if len(cut):
                    keep = np.ones(len(starts), dtype=bool)
                    keep[cut] = False
                    raw = raw[np.repeat(keep, np.diff(np.append(starts, len(raw))))]
                    texts.append(raw.tobytes().decode("utf-8", "replace"))
                else:
                    texts.append(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                names=["doc_id", "text", "n_sentences", "n_removed"])

    return docs.select("doc_id", "text", "cut").mapInArrow(edit, "doc_id long, text string, n_sentences long, n_removed long")


def remove_repeats(docs: DataFrame, least: int = RUN_WORDS) -> DataFrame:
    """doc_id, text without repeated passages, n_sentences and n_removed of every document.

    A run is the fewest sentences, SEVERAL at least, from one on or up to one that hold
    ``least`` words; case and punctuation do not count.  Of equal runs in the whole table the first, by doc_id and
    place, stays; every sentence that another one covers goes.  Rows that repeat both
    doc_id and text count as one document and stay alike; null texts stay null; texts
    of fewer words or sentences have no run and stay.  Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    found = staged(sentence_runs(docs, least), "sentence-runs")
    place = F.struct("doc_id", "text_key", "first")
    firsts = found.groupBy("run").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    cuts = (found.join(firsts.select("run", "kept"), "run").filter(~place.eqNullSafe(F.col("kept")))
            .select("doc_id", "text_key", F.explode(F.sequence("first", F.col("first") + F.col("sentences") - 1)).alias("i"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("i").alias("cut")))
    cuts = cuts.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "cut")
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))
    return without_sentences(docs.join(cuts, same, "left"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
