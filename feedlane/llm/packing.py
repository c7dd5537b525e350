"""Pack tokenised documents into sequences of a fixed length with little waste."""

from __future__ import annotations

import bisect
import os
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.staging import staged

PIECES = ("doc_id bigint, piece int, start long, length long, ids_crc32 long")
#: Entries a task's word cache holds before it starts anew.
CACHED_WORDS = 1_000_000
PLAIN = (string.ascii_letters + string.digits).encode()
MARKS = string.punctuation.replace("'", "").encode()
#: A sequence with more room than this share of its length is packed again with those of other groups.
ROOM = 1 / 64


class WordIds:
    """Token ids of texts, as little-endian 32-bit bytes, through a cache of words.

    The tokenizer drops white space and never joins tokens across it, so a text's
    ids are those of its white-space separated words in a row.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """One value per text; texts are taken in groups so new words are encoded together."""
        for i in range(0, len(texts), 256):
            split = [self.folded(t).split() for t in texts[i:i + 256]]
            if len(self.ids) > CACHED_WORDS:
                self.ids.clear()
            new = set().union(*split).difference(self.ids)
            parts = {w: (w,) if self.may_hold_added(w.lower()) else bare_parts(w) for w in new}
            self.learn(list(set(chain.from_iterable(parts.values())).difference(self.ids)))
            self.ids.update((w, b"".join(map(self.ids.__getitem__, own))) for w, own in parts.items() if len(own) > 1)
            for words in split:
                yield b"".join(map(self.ids.__getitem__, words))

    def folded(self, text: bytes) -> bytes:
        """``text`` with A-Z as a-z, so that fewer words differ, where the tokenizer ignores case.

        It tells the names of added tokens by case, so a text that may hold one stays as it is.
        """
        if not self.folds_case:
            return text
        low = text.lower()
        return text if self.may_hold_added(low) else low

    def may_hold_added(self, low: bytes) -> bool:
        """Whether the name of an added token, which is never cut, stands in ``low`` but for its case."""
        return any(name in low for name in self.added)

    def learn(self, new: list[bytes]) -> None:
        """Remember the ids of new words."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in new], add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, found)]) * 4
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        self.ids.update(zip(new, map(data.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist()))))


def bare_parts(word: bytes) -> tuple[bytes, ...]:
    """``word`` cut between letters or digits and the marks around them, as the tokenizer cuts it too.

    Only ASCII is told apart here; apostrophes belong to words.
    """
    right = word.rstrip(MARKS)
    bare = right.lstrip(MARKS)
    if len(bare) == len(word) or not bare or bare[0] not in PLAIN or bare[-1] not in PLAIN:
        return (word,)
    return tuple(p for p in (right[:len(right) - len(bare)], bare, word[len(right):]) if p)


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One encoder for all tasks of a worker process, so each meets a filled cache."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids plus ``end_id``, cut only where longer than ``capacity``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = word_ids(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else pa.RecordBatch.from_pylist(
                    [], pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                                   ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions: longest first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    gaps: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        at = bisect.bisect_left(gaps, (size, -1))
        if at == len(gaps):
            bins.append([])
            gap, b = capacity, len(bins) - 1
        else:
            gap, b = gaps.pop(at)
        bins[b].append(int(i))
        if gap > size:
            bisect.insort(gaps, (gap - size, b))
    return bins


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty bins by moves and exchanges that raise the sum of squared fills.

    The emptiest bin gives its items to the others: an item moves into a gap that
    takes it; else it is exchanged for a shorter item, or for two that are shorter
    together, of a fuller bin, which fills that bin further.  Every step raises the
    squared fill, so the search ends; a bin without items is dropped.
    """
    fill = {b: int(lengths[items].sum()) for b, items in enumerate(bins)}
    open_bins = sorted((b for b in fill if fill[b] < capacity), key=fill.get)
    slack = sum(capacity - fill[b] for b in open_bins)
    for low in list(open_bins):
        if slack - (capacity - fill[low]) < fill[low]:
            break  # the other gaps together cannot take this bin
        improved = True
        while improved and bins[low]:
            improved = False
            for item in sorted(bins[low], key=lambda i: -lengths[i]):
                size = int(lengths[item])
                for b in reversed(open_bins):
                    gap = capacity - fill[b]
                    if b == low or not gap or not bins[b] or fill[b] < fill[low]:
                        continue
                    back = _exchange(bins[b], lengths, size, gap)
                    if back is None:
                        continue
                    moved = size - int(lengths[back].sum())
                    bins[low] = [i for i in bins[low] if i != item] + back
                    bins[b] = [i for i in bins[b] if i not in back] + [item]
                    fill[low] -= moved
                    fill[b] += moved
                    improved = True
                    break
        slack -= capacity - fill[low] if bins[low] else capacity
    return [b for b in bins if b]


def _exchange(items: list[int], lengths: np.ndarray, size: int, gap: int) -> list[int] | None:
    """Items to take out (none, one or two) so that one of ``size`` fits and fills more."""
    if size <= gap:
        return []
    own = [(int(lengths[i]), i) for i in items]
    one = [(n, i) for n, i in own if size - gap <= n < size]
    if one:
        return [min(one)[1]]
    if len(own) < 2:
        return None
    own.sort()
    n = np.array([n for n, _ in own])
    other = np.maximum(np.searchsorted(n, size - gap - n), np.arange(1, len(n) + 1))  # the shortest later one that will do
    both = n[:-1] + n[np.minimum(other[:-1], len(n) - 1)]
    both = np.where((other[:-1] < len(n)) & (both < size), both, size)
    k = int(both.argmin())
    return [own[k][1], own[other[k]][1]] if both[k] < size else None


def pack(pieces: DataFrame, capacity: int, group_rows: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to pieces of at most ``capacity``.

    Pieces are dealt evenly into groups of about ``group_rows``, packed side by side.
    Sequences that stay underfull are dealt anew and packed with those of other groups,
    until one group holds them all or a round needs no fewer sequences than before.
    ``pieces`` must be a stored table, as a row's group comes from its place there.
    """
    columns, done, turn, before = pieces.columns, None, 0, None
    while True:
        groups = max(1, -(-pieces.count() // group_rows))

        def fill_group(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins = local_search(best_fit(lengths, capacity), lengths, capacity)
            order = np.concatenate([np.array(b) for b in bins])
            sizes = np.array([len(b) for b in bins])
            ends = np.cumsum(lengths[order])
            last = np.cumsum(sizes) - 1
            fill = np.diff(ends[last], prepend=0)
            out = rows.iloc[order].copy()
            out["sequence_id"] = (turn << 56) + (int(rows["group"].iloc[0]) << 20) + np.repeat(np.arange(len(bins)), sizes)
            out["offset"] = ends - lengths[order] - np.repeat(ends[last] - fill, sizes)
            out["underfull"] = np.repeat(fill < capacity * (1 - ROOM), sizes)
            return out.drop(columns="group")

        dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups)))
        packed = staged(dealt.groupBy("group").applyInPandas(fill_group, PIECES + ", sequence_id long, offset long, underfull boolean"), "packed")
        used = packed.select("sequence_id").distinct().count()
        if groups == 1 or used == before:
            done = packed if done is None else done.unionByName(packed)
            return done.drop("underfull")
        full, rest = packed.filter("not underfull"), packed.filter("underfull")
        done = full if done is None else done.unionByName(full)
        before = rest.select("sequence_id").distinct().count()
        pieces, turn = rest.select(columns), turn + 1


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents as pieces placed in sequences of at most ``capacity`` tokens.

    Per piece: doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32 of its little-endian 32-bit ids, sequence_id and offset.  A null or empty
    text is the end id alone; repeated rows are packed as often as they occur; an empty
    table gives no rows.  Columns other than doc_id and text are not read.
    """
    return pack(staged(token_pieces(docs, tokenizer_json, capacity, end_id), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the vocabulary in ``$TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), f.read())
