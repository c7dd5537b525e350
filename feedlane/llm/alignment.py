"""Align the tokens that two tokenizers make of the same texts, by byte position."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.staging import staged

#: Texts are aligned together up to so many characters; one longer text is taken alone.
SLICE_CHARS = 1 << 19
#: Chunks a worker remembers the tokens of before it starts anew.
CACHED_CHUNKS = 400_000
#: A word with the white space before it.  A chunk ends where a blank or line feed follows
#: something else than white space; no token of either side reaches over that.  White space at
#: the end of a text belongs to its last word: the second side has no tokens for a blank alone.
CHUNK = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*(?:\s+\Z)?|\s+")
#: How byte-level BPE cuts texts into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Marks tokens of the second side, and chunks that do not decode to their own bytes.
SECOND, BROKEN = 1 << 31, (1 << 32) - 1

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = (f"block long, doc_id array<bigint>, {', '.join(f'{c} array<bigint>' for c in COUNTS)}, groups_sha256 array<string>, "
         "pair array<bigint>, times array<bigint>, links binary")


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones
    stand for themselves, the others for letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class TokenPairs:
    """Token ids of a text on both sides, through a cache of its chunks."""

    def __init__(self, byte_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        spec, letters = json.loads(byte_json), byte_of_letter()
        special = {t["content"] for t in spec["added_tokens"]}
        self.bytes_a = {i: bytes(map(letters.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("not a plain byte-level BPE whose ids are in the order of its merges")
        self.first = Encoding("first", pat_str=WORDS, mergeable_ranks={t: i for i, t in self.bytes_a.items()}, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=piece_model)
        pieces = map(self.second.id_to_piece, range(self.second.vocab_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.sizes = [np.zeros(max(self.bytes_a) + 1, np.int64), np.array(list(map(len, self.bytes_b)))]
        self.sizes[0][list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """For each text both sides' ids, those of the second marked; none if a side's bytes differ from the text's."""
        split = [CHUNK.findall(f" {t}") if t else [] for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        self.learn(list(set().union(*split) - self.known.keys()))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<u4") for chunks in split]
        return [i if BROKEN not in i else i[:0] for i in ids]

    def learn(self, new: list[str]) -> None:
        """Remember the ids of new chunks: for each those of the first side, then of the second."""
        if not new:
            return
        first = list(map(self.first.encode_ordinary, new))
        # The second side puts a blank before each text: the chunk's own, or one to take off.
        second = self.second.encode([c[1:] if c[0] == " " else c for c in new], num_threads=1)
        second = [ids if c[0] == " " else ids[1:] for c, ids in zip(new, second)]
        a, b = (np.fromiter(chain.from_iterable(side), "<u4") for side in (first, second))
        n_a, n_b = (np.cumsum(list(map(len, side))) for side in (first, second))
        ids = np.empty(len(a) + len(b), "<u4")
        ids[np.arange(len(a)) + np.repeat(np.append(0, n_b[:-1]), np.diff(n_a, prepend=0))] = a
        ids[np.arange(len(b)) + np.repeat(n_a, np.diff(n_b, prepend=0))] = b | SECOND
        data, ends = ids.tobytes(), (4 * (n_a + n_b)).tolist()
        self.known.update(zip(new, map(data.__getitem__, map(slice, [0, *ends], ends))))
        # The first side gives back every byte.
        if b"".join(map(self.bytes_b.__getitem__, b.tolist())) != "".join(new).encode():
            for chunk, own in zip(new, second):
                if b"".join(map(self.bytes_b.__getitem__, own)) != chunk.encode():
                    self.known[chunk] = np.array([BROKEN], "<u4").tobytes()


@lru_cache(maxsize=1)
def token_pairs(byte_json: str, piece_model: bytes) -> TokenPairs:
    """One encoder for all tasks of a worker process, so each meets a filled cache."""
    return TokenPairs(byte_json, piece_model)


@lru_cache(maxsize=1)
def digits(n: int) -> np.ndarray:
    """The numbers below ``n`` in decimal, in rows of bytes with zeros behind and room for one more."""
    return np.array([str(i) for i in range(n)], f"S{len(str(n)) + 1}").view(np.uint8).reshape(n, -1)


def side(ids: np.ndarray, doc: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """Tokens in order with their document and their place among all bytes of the slice."""
    end = np.cumsum(sizes[ids])
    return pd.DataFrame({"start": end - sizes[ids], "end": end, "doc": doc, "id": ids, "n": np.arange(len(ids))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of overlapping tokens: each start falls into one token of the other side."""
    starts_in_b = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    starts_in_a = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
    equal = np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)  # found already
    return pd.concat([starts_in_b, starts_in_a[~equal]], ignore_index=True)


def group_text(a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, documents of these) of ``a1,a2|b1;a3|b2``: each group's ids on both sides, written as in ``table``."""
    groups = [np.searchsorted(ends, x["end"].to_numpy()) for x in (a, b)]
    before = [np.searchsorted(groups[1], groups[0], "left"), np.searchsorted(groups[0], groups[1], "right")]
    rows = np.empty((len(a) + len(b), table.shape[1] + 1), np.uint8)
    doc = np.empty(len(rows), np.int64)
    for x, group, skip, mark in zip((a, b), groups, before, b"|;"):
        at = np.arange(len(x)) + skip
        rows[at, :-1] = table[x["id"].to_numpy()]
        rows[at, -1] = np.where(np.append(np.diff(group) != 0, True), mark, ord(","))
        doc[at] = x["doc"]
    written = rows != 0
    return rows[written], np.repeat(doc, written.sum(axis=1))


def aligned_blocks(docs: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """One row per slice of documents: what its texts give, its different pairs of linked
    ids with how often each is linked, and for every link in order which of these it is."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block = token_pairs(byte_json, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(size // SLICE_CHARS)) + 1), len(batch)]):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(start, end - start).columns)
                block += 1
                yield pa.RecordBatch.from_pylist([{"block": block, "doc_id": doc_ids, **aligned(texts, tokens)}], arrow_schema)

    array = pa.list_(pa.int64())
    arrow_schema = pa.schema([("block", pa.int64()), ("doc_id", array), *((c, array) for c in COUNTS), ("groups_sha256", pa.list_(pa.string())),
                              ("pair", array), ("times", array), ("links", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, BLOCK)


def aligned(texts: list[str], tokens: TokenPairs) -> dict:
    """The columns of ``aligned_blocks`` for some texts."""
    found = tokens.encode(texts)
    doc = np.repeat(np.arange(len(texts)), list(map(len, found)))
    ids = np.concatenate([*found, np.empty(0, "<u4")]).astype(np.int64)
    second = ids >= SECOND
    a, b = side(ids[~second], doc[~second], tokens.sizes[0]), side(ids[second] - SECOND, doc[second], tokens.sizes[1])
    digests = [""] * len(texts)
    if len(ids):
        pairs = overlaps(a, b)
        links = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("end_a")
        ends = links["end_a"].unique()
        text, of = group_text(a, b, ends, digits(max(map(len, tokens.sizes))))
        bounds = np.searchsorted(of, np.arange(len(texts) + 1))
        for i in np.flatnonzero(np.diff(bounds)):
            digests[i] = hashlib.sha256(text[bounds[i]:bounds[i + 1] - 1]).hexdigest()  # without the last mark
        linked, own = links["id_a"].to_numpy() << 32 | links["id_b"].to_numpy(), links["doc"].to_numpy()
        group_docs = own[np.unique(links["end_a"].to_numpy(), return_index=True)[1]]
    else:
        linked = own = group_docs = np.empty(0, np.int64)
    pair, link, times = np.unique(linked, return_inverse=True, return_counts=True)
    counts = (np.bincount(x, minlength=len(texts)) for x in (a["doc"], b["doc"], group_docs, own))
    return {**dict(zip(COUNTS, counts)), "groups_sha256": digests, "pair": pair, "times": times, "links": link.astype("<i4").tobytes()}


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, count, best): links of each pair of ids in all texts, and whether no other first id has more with its second."""
    counts = staged(blocks.select(F.explode(F.arrays_zip("pair", "times")).alias("p")).groupBy("p.pair").agg(F.sum("p.times").alias("count")),
                    "pair-counts")
    second = F.col("pair").bitwiseAND((1 << 32) - 1).alias("second")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    return (counts.withColumn("second", second).join(most, "second")
            .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))


def align_documents(docs: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """How the tokens of a byte-level BPE (a) and a SentencePiece model (b) meet in each text.

    ``docs`` has doc_id and text.  Both sides tokenise a blank and the text, special
    tokens' strings as plain text.  Where tokens of both sides end together, the text is cut into
    groups and the two tokens are linked.  Returns doc_id, n_a, n_b, n_groups and n_links;
    n_best, the links whose pair of ids is the most frequent one for its second id in all
    texts; count_sum, the sum of all links' frequencies; and groups_sha256, the digest of
    the groups' ids.

    Null and empty texts, and those that a side does not give back byte for byte, have no
    tokens.  Repeated rows and ids stay; other columns are not read.  The texts of a slice are
    in memory at once, so one text may be as long as a task can hold.
    """
    blocks = staged(aligned_blocks(docs, byte_json, piece_model), "aligned-texts")
    # A block names each of its pairs once, so a frequent pair has a row per block, not per link.
    known = (blocks.select("block", F.posexplode("pair").alias("at", "pair")).join(pair_counts(blocks), "pair")
             .groupBy("block").agg(F.collect_list(F.struct("at", "count", "best")).alias("known")))

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cells = {name: batch.column(name)[row] for name in batch.schema.names}
                doc_ids, links = cells["doc_id"].values, np.frombuffer(cells["links"].as_py(), "<i4")
                count, best = np.zeros((2, len(cells["known"].values) if cells["known"].is_valid else 0), np.int64)
                if len(count):
                    at, n, is_best = (c.to_numpy(zero_copy_only=False) for c in cells["known"].values.flatten())
                    count[at], best[at] = n, is_best
                ends = np.concatenate(([0], np.cumsum(cells["n_links"].values.to_numpy())))
                sums = [np.diff(np.concatenate(([0], np.cumsum(x[links])))[ends]) for x in (best, count)]
                yield pa.RecordBatch.from_arrays([doc_ids, *(cells[c].values for c in COUNTS), *map(pa.array, sums), cells["groups_sha256"].values],
                                                 names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    columns = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS, "n_best", "count_sum"])
    return blocks.drop("pair", "times").join(known, "block", "left").mapInArrow(total, f"{columns}, groups_sha256 string")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Both tokenizers' tokens in all documents; TOKENIZER_DIR names the vocabularies' folder."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    return align_documents(spark.read.parquet(f"{root}/documents.parquet"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
                           (folder / "piece_bpe_32k.model").read_bytes())
