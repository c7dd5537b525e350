"""Exact search for the vectors with the largest inner products, pruned by length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlane.llm.staging import staged

SCALE = 256
#: Queries searched for at once; each block reads the vectors anew.
QUERY_BLOCK = 4096
#: A bucket whose vectors must be at least so close to the query is searched by coordinate.
COORDINATE_COSINE = 0.8


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, dims, norm, v): components floor(SCALE * x), as 64-bit integers in bytes.

    Rows with a null id, a null vector, or a null or non-finite component are left out.
    """

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vec_id is None or not x.is_valid or x.values.null_count:
                    continue
                x = x.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(x).all():
                    v = np.floor(SCALE * x)
                    rows.append((vec_id, len(v), float(np.sqrt((v * v).sum())), v.astype("<i8").tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.float64(), pa.binary()))],
                names=["vec_id", "dims", "norm", "v"])

    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(convert, "vec_id long, dims int, norm double, v binary"))


def products(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Exact integer inner products a @ b.T; ``longest`` bounds |a| |b|."""
    kind = np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id, repeats once."""
    order = np.lexsort((ids, -scores, query))
    query, ids = query[order], ids[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(query) != 0) | (np.diff(ids) != 0) | (np.diff(scores[order]) != 0)
    order, query = order[new], query[new]
    rank = np.arange(len(query)) - np.searchsorted(query, query, "left")
    return order[rank < k]


class Block:
    """Queries of one dimension with a lower bound of each one's k-th best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, k: int):
        self.ids, self.vectors, self.norms, self.k = ids, vectors, norms, k
        self.least = np.full(len(ids), np.iinfo(np.int64).min)
        for i in range(0, len(ids), 512):
            scores = products(vectors[i:i + 512], vectors, norms.max() ** 2)
            scores[self.ids[i:i + 512, None] == ids[None]] = np.iinfo(np.int64).min
            if len(ids) > k:
                self.least[i:i + 512] = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]

    def search(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query, id, score) of a bucket's candidates for the k best; norms fall."""
        longest = norms[0] if len(norms) else 0.0
        reach = self.norms * longest
        cosine = np.divide(self.least, reach, out=np.where(self.least > 0, 2.0, -1.0), where=reach > 0)
        alive = np.flatnonzero(cosine <= 1 + 1e-9)
        narrow = alive[cosine[alive] >= COORDINATE_COSINE]
        wide = alive[cosine[alive] < COORDINATE_COSINE]
        found = [(np.empty(0, np.int64),) * 3]
        for q in narrow:
            near = self._by_coordinate(q, cosine[q], vectors, norms)
            found.append(self._kept(np.array([q]), ids[near], vectors[near], longest))
        for i in range(0, len(wide), 512):
            part = wide[i:i + 512]
            least = (self.least[part] / np.maximum(self.norms[part], 1e-300)).min()
            n = np.searchsorted(-norms, -least * (1 - 1e-9), "right") if least > 0 else len(norms)
            found.append(self._kept(part, ids[:n], vectors[:n], longest))
        query, ids, scores = map(np.concatenate, zip(*found))
        top = best(query, ids, scores, self.k)
        return self.ids[query[top]], ids[top], scores[top]

    def _by_coordinate(self, q: int, cosine: float, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Vectors whose share of the query's largest coordinate allows the cosine."""
        axis = int(np.abs(self.vectors[q]).argmax())
        own = np.arccos(np.clip(self.vectors[q, axis] / self.norms[q], -1, 1))
        width = np.arccos(min(cosine, 1.0)) + 1e-7
        share = vectors[:, axis] / np.maximum(norms, 1e-300)
        return np.flatnonzero((share >= np.cos(min(own + width, np.pi))) & (share <= np.cos(max(own - width, 0.0)) + 1e-12))

    def _kept(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float) -> tuple[np.ndarray, ...]:
        scores = products(self.vectors[queries], vectors, float(self.norms[queries].max() * longest))
        q, v = np.nonzero((scores >= self.least[queries][:, None]) & (self.ids[queries][:, None] != ids[None]))
        top = best(q, ids[v], scores[q, v], self.k)
        return queries[q[top]], ids[v[top]], scores[q[top], v[top]]


def _matrix(table: pa.Table | pa.RecordBatch, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("v").to_pylist()), "<i8").reshape(-1, dims)


def _blocks(queries: pa.Table, k: int) -> dict[int, Block]:
    out = {}
    for dims in set(queries.column("dims").to_pylist()):
        rows = queries.filter(pc.equal(queries.column("dims"), dims))
        ids, first = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
        out[dims] = Block(ids, _matrix(rows, dims)[first], rows.column("norm").to_numpy()[first], k)
    return out


def top_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k largest integer inner products.

    Vectors are dealt into buckets of like length, longest first.  The score a query
    still needs, over both lengths, is the cosine a bucket's vectors must reach: over 1
    the bucket is passed over; near 1 only vectors with a fitting share of the query's
    main coordinate are multiplied; else those that are long enough.  Queries are rows
    where ``is_query`` holds; they go through in blocks of a bounded size.  Ties go to
    the smaller vec_id; rows with the query's own id are no candidates; repeated rows
    count once; vectors of another dimension are not compared; invalid vectors (see
    integer_vectors) take no part.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors)
    whole = staged(whole.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id"),
                   "vectors-by-length")
    queries = whole.filter(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for i in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow()
        shared = spark.sparkContext.broadcast(_blocks(block, k))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dims, queries in shared.value.items():
                    rows = batch.filter(pc.equal(batch.column("dims"), dims))
                    norms = rows.column("norm").to_numpy()
                    order = np.argsort(-norms, kind="stable")
                    result = queries.search(rows.column("vec_id").to_numpy()[order], _matrix(rows, dims)[order], norms[order])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in result], names=["query_id", "vec_id", "score"])

        part = staged(whole.mapInArrow(search, "query_id long, vec_id long, score long"), "top-products")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest products of every fiftieth embedding with all others."""
    return top_products(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id % 50 = 0")
