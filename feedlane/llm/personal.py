"""Personal data in texts: exact patterns, and a trained tagger for further forms."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.staging import staged
from feedlane.llm.tagger import KINDS, Tagger, character_classes

#: Windows start every STRIDE characters and hold WINDOW of them.
WINDOW, STRIDE = 96, 32
#: Windows to train the tagger on, at most.
SAMPLE_WINDOWS = 1500
#: Least mean probability of a tagged span.
CONFIDENCE = 0.95

# Quantifiers ending in + after + never give back, so long runs are read once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    own = [int(d) for d in digits[::-1]]
    return sum(own[::2] + [d * 2 - 9 * (d > 4) for d in own[1::2]]) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether a span of this kind holds up: digits, ranges and check sum."""
    digits = re.sub("[^0-9]", "", text)
    if KINDS[kind] == "email":
        return "@" in text
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost and apart for each kind; invalid ones are dropped."""
    found, end = [], 0
    if "@" in text:
        backwards = text[::-1]
        for m in DOMAIN.finditer(text):
            start = max(end, m.start() - len(LOCAL.match(backwards, len(text) - m.start())[0]))
            if start < m.start():
                end = m.end()
                found.append((start, 0, end))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found)


def windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an at sign, as every kind does."""
    last = max(0, -(-(len(text) - WINDOW) // STRIDE))
    marks = np.unique([m.start() // STRIDE for m in MARK.finditer(text)])
    return [int(i) * STRIDE for i in np.unique((marks[:, None] - np.arange(WINDOW // STRIDE)).ravel()) if 0 <= i <= last]


def marked_documents(docs: DataFrame) -> DataFrame:
    """doc_id, pattern spans, and the windows (at, text) the tagger has to read."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
        parts_type = pa.list_(pa.struct([("at", pa.int64()), ("text", pa.string()), ("last", pa.bool_())]))
        for batch in batches:
            spans, parts = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                if not MARK.search(text):
                    spans.append([])
                    parts.append([])
                    continue
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in pattern_spans(text)])
                parts.append([{"at": i, "text": text[i:i + WINDOW], "last": i + WINDOW >= len(text)} for i in windows(text)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type), pa.array(parts, parts_type)],
                                             names=["doc_id", "spans", "windows"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, spans array<struct<start:long,kind:int,end:long>>, windows array<struct<at:long,text:string,last:boolean>>")


def training_rows(sample: list[tuple[str, list[Span]]]) -> tuple[np.ndarray, np.ndarray]:
    """Classes and tags of labelled windows, and of the same with phones lacking their country code."""
    x, tags = [], []
    for text, spans in sample:
        for bare in (False, True):
            own = np.zeros(len(text), np.int64)
            keep = np.ones(len(text), dtype=bool)
            for start, kind, end in spans:
                if bare and KINDS[kind] == "phone" and " (" in text[start:end]:
                    code = text.index(" (", start) + 1
                    keep[start:code] = False
                    start = code
                own[start:end] = 2 * kind + 2
                own[start] = 2 * kind + 1
            if bare and keep.all():
                continue
            row, tag = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, np.int64)
            row[:keep.sum()], tag[:keep.sum()] = character_classes(text)[keep], own[keep]
            x.append(row)
            tags.append(tag)
    return np.array(x), np.array(tags)


def train_tagger(marked: DataFrame, rows: int = SAMPLE_WINDOWS) -> Tagger | None:
    """A tagger fitted to at most ``rows`` windows, labelled with the spans wholly inside; None without any."""
    part = F.explode("windows").alias("w")
    sample = (marked.select("doc_id", "spans", part).orderBy(F.xxhash64("doc_id", "w.at"), "doc_id", "w.at", "w.text").limit(rows)
              .select("w.at", "w.text", F.filter("spans", lambda s: (s["end"] > F.col("w.at")) & (s["start"] < F.col("w.at") + WINDOW)).alias("spans"))
              .collect())
    labelled = []
    for at, text, spans in sample:
        own = [(s["start"] - at, s["kind"], s["end"] - at) for s in spans]
        if all(s >= 0 and e <= len(text) for s, _, e in own):
            labelled.append((text, own))
    return Tagger().train(*training_rows(labelled)) if labelled else None


def reconciled(candidates: list[tuple[int, int, int, float]], fixed: list[Span]) -> list[Span]:
    """The disjoint candidates (start, kind, end, weight) of the largest total weight, clear of ``fixed``.

    The candidates come from all of a document's windows; one choice is made for the
    whole document, so a span cut short in one window yields to the whole one.
    """
    taken = sorted((s, e) for s, _, e in fixed)
    starts = [s for s, _ in taken]
    free = []
    for c in set(candidates):
        i = int(np.searchsorted(starts, c[2]))
        if all(e <= c[0] for _, e in taken[max(0, i - len(KINDS) * 2):i]):
            free.append(c)
    free.sort(key=lambda c: (c[2], c))
    ends = [c[2] for c in free]
    best, pick = [0.0], []
    for i, c in enumerate(free):
        before = int(np.searchsorted(ends[:i], c[0], "right"))
        pick.append((best[before] + c[3] > best[i], before))
        best.append(max(best[i], best[before] + c[3]))
    out, i = [], len(free)
    while i:
        chosen, before = pick[i - 1]
        if chosen:
            out.append(free[i - 1][:3])
        i = before if chosen else i - 1
    return sorted(out)


def tagged_spans(tagger: Tagger, parts: list[dict]) -> list[tuple[int, int, int, float]]:
    """Valid, confident spans of all windows, in the document's places; none cut by a window's edge."""
    found = []
    x = np.zeros((len(parts), WINDOW), np.int64)
    for row, p in zip(x, parts):
        row[:len(p["text"])] = character_classes(p["text"])
    for p, tags, sure in zip(parts, *tagger.decode(x)):
        n = len(p["text"])
        for start in np.flatnonzero(tags[:n] % 2 == 1):
            end = int(start) + 1
            while end < n and tags[end] == tags[start] + 1:
                end += 1
            kind, text = int(tags[start]) // 2, p["text"][start:end]
            whole = (start > 0 or p["at"] == 0) and (end < n or p["last"])
            if whole and sure[start:end].mean() >= CONFIDENCE and is_valid(kind, text):
                found.append((p["at"] + int(start), kind, p["at"] + end, float(sure[start:end].sum())))
    return found


def personal_data(docs: DataFrame, rows: int = SAMPLE_WINDOWS) -> DataFrame:
    """doc_id, ``base`` and ``spans``: arrays of (start, kind, end), in code points, end exclusive.

    ``base`` holds the matches of fixed patterns for KINDS.  ``spans`` adds what a tagger
    finds besides, such as phone numbers without their country code; it learns from at
    most ``rows`` windows labelled by the patterns and reads every window of every text
    that holds a digit or an at sign, which each kind needs.  Null and empty texts have
    no spans; repeated rows are read alike.  Other columns are not read.
    """
    marked = staged(marked_documents(docs), "marked-documents")
    shared = docs.sparkSession.sparkContext.broadcast(train_tagger(marked, rows))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for own, parts in zip(batch.column(1).to_pylist(), batch.column(2)):
                if shared.value and len(parts):
                    base, parts = [(s["start"], s["kind"], s["end"]) for s in own], parts.as_py()
                    more = [c for i in range(0, len(parts), 256) for c in tagged_spans(shared.value, parts[i:i + 256])]
                    own = own + [{"start": s, "kind": k, "end": e} for s, k, e in reconciled(more, base)]
                spans.append(sorted(own, key=lambda s: (s["start"], s["kind"])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(spans, batch.schema.field("spans").type)],
                                             names=["doc_id", "base", "spans"])

    span = "array<struct<start:long,kind:int,end:long>>"
    return marked.mapInArrow(add, f"doc_id long, base {span}, spans {span}")


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of pattern matches by kind, their digest, and all spans as text, per document."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(_count("base", k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
