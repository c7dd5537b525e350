"""Find the words of documents that also stand in benchmark items."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.staging import staged
from feedlane.llm.words import shingles, slices, words_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a token: an item window is the set of its runs of so many words.
TOKEN_WORDS = 5
#: The filter of benchmark tokens has 2**22 places however many there are.
FILTER_BITS = 22

SCANNED = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("text_key", pa.string()),
    ("regions", pa.list_(pa.struct([("width", pa.int32()), ("at", pa.int64()), ("words", pa.list_(pa.string()))])))])
SCANNED_SQL = ("doc_id long, n_words long, text_key string, "
               "regions array<struct<width:int,at:long,words:array<string>>>")


def item_words(text: Column) -> Column:
    """The words of an item, A-Z as a-z."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, window): every ``size`` consecutive words, or all words of a shorter item."""
    words = item_words(F.col("text"))
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).filter(n > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
            .distinct())


def _width(words: Column) -> Column:
    return F.least(F.size(words), F.lit(TOKEN_WORDS))


def _tokens(words: Column, width: Column) -> Column:
    """Each run of ``width`` words as text."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - width + 1),
                       lambda i: F.array_join(F.slice(words, i, width), " "))


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def token_filter(items: DataFrame, widths: list[int]) -> np.ndarray:
    """Which of the filter's places some token of the items takes."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, offsets in slices(batch.column(0)):
                words = words_of(raw, offsets)
                for width in widths:
                    found, whole = shingles(words.hashes, words.first, width)
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(_places(found[whole])))], names=["place"])

    taken = np.zeros(1 << FILTER_BITS, dtype=bool)
    taken[items.select(F.col("text").cast("string")).mapInArrow(places, "place long").distinct()
          .toArrow().column(0).to_numpy()] = True
    return taken


def scan(docs: DataFrame, taken: np.ndarray, shortest: dict[int, int]) -> DataFrame:
    """Word counts, and the regions where enough benchmark tokens follow each other.

    ``shortest`` gives for each token width the fewest tokens in a row that a window
    has; a shorter run cannot hold one.  Only documents with regions get a text key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(taken))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for row, end, raw, offsets in slices(batch.column(1)):
                words = words_of(raw, offsets)
                regions: list[list | None] = [None] * (end - row)
                keys: list[str | None] = [None] * (end - row)
                for width, least in shortest.items():
                    found, whole = shingles(words.hashes, words.first, width)
                    hits = np.flatnonzero(known[_places(found)] & whole)
                    doc = np.searchsorted(words.first, hits, "right") - 1
                    cut = np.flatnonzero((np.diff(hits) > 1) | (np.diff(doc) > 0)) + 1
                    first, last = np.concatenate(([0], cut)), np.concatenate((cut, [len(hits)])) - 1
                    for i in np.flatnonzero(last - first + 1 >= least) if len(hits) else ():
                        d, a, b = int(doc[first[i]]), int(hits[first[i]]), int(hits[last[i]]) + width
                        if regions[d] is None:
                            regions[d] = []
                            keys[d] = hashlib.sha256(raw[offsets[d]:offsets[d + 1]]).hexdigest()
                        regions[d].append({"width": width, "at": a - int(words.first[d]), "words": words.text(a, b)})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(np.diff(words.first)),
                     pa.array(keys, pa.string()), pa.array(regions, SCANNED.field("regions").type)], schema=SCANNED)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, SCANNED_SQL)


def window_hits(regions: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """(text_key, start, end, window): every place where a window occurs, exactly.

    Tokens are ordered by how often the regions hold them.  An occurrence holds all
    tokens of its window, so joining on the window's rarest token finds each; its
    offset then bounds the place, and the words there are compared.
    """
    reach = size - 1
    tokens = (regions
              .select("text_key", "at", "width", "words", F.posexplode(_tokens(F.col("words"), F.col("width")))
                      .alias("i", "token"))
              .withColumn("left", F.least("i", F.lit(reach)))
              .select("text_key", "width", "token", "left", (F.col("at") + F.col("i")).alias("place"),
                      F.slice("words", F.col("i") - F.col("left") + 1, F.col("left") + size).alias("near")))
    counts = tokens.groupBy("width", "token").agg(F.count(F.lit(1)).alias("n"))
    rarest = (windows.select("window").distinct().withColumn("width", _width(F.col("window")))
              .select("window", "width", F.posexplode(_tokens(F.col("window"), F.col("width"))).alias("offset", "token"))
              .join(counts, ["width", "token"], "left")
              .groupBy("window", "width")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "token")).alias("r"))
              .filter("r.n > 0")
              .select("window", "width", "r.offset", "r.token"))
    start = F.col("place") - F.col("offset")
    return (tokens.join(rarest, ["width", "token"])
            .filter((F.col("offset") <= F.col("left"))
                    & (F.slice("near", F.col("left") - F.col("offset") + 1, F.size("window")) == F.col("window")))
            .select("text_key", start.alias("start"), (start + F.size("window")).alias("end"), "window"))


def covered_words(spans: Column) -> Column:
    """Words inside the union of an array of (start, end)."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.array_sort(spans), F.struct(zero.alias("n"), zero.alias("upto")),
        lambda a, x: F.struct((a["n"] + F.greatest(zero, x["end"] - F.greatest(x["start"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], x["end"]).alias("upto")),
        lambda a: a["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items these come from.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.
    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, sorted as
    text, joined by commas) and contaminated.  Null texts have no words; repeated rows
    each get their row; items without an id count as hits but are not listed; without
    items nothing is hit.  Other columns are not read.
    """
    windows = staged(item_windows(items, window), "item-windows")
    shortest = {r["width"]: r["n"] for r in windows.groupBy(_width(F.col("window")).alias("width"))
                .agg(F.min(F.size("window") - _width(F.col("window")) + 1).alias("n")).collect()}
    scanned = staged(scan(docs, token_filter(items, list(shortest)), shortest), "benchmark-regions")
    texts = scanned.filter(F.col("text_key").isNotNull()).dropDuplicates(["text_key"])
    hits = window_hits(texts.select("text_key", F.inline("regions")), windows, window)
    found = staged(hits.groupBy("text_key").agg(
        covered_words(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
        F.collect_set("window").alias("windows")), "benchmark-hits")
    listed = (found.select("text_key", F.explode("windows").alias("window")).join(windows, "window")
              .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    found = found.select("text_key", "n_hit").join(listed, "text_key")
    clean = scanned.filter(F.col("text_key").isNull()).select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    near = scanned.filter(F.col("text_key").isNotNull()).select("doc_id", "n_words", "text_key").join(
        found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return clean.unionByName(near).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
