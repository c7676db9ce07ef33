"""Exact search for the vectors with the highest inner products, with a pivot table.

The distances from every vector to some pivot vectors are computed once. For a
query, the triangle inequality turns them into a lower bound on its distance to
each vector, the largest over all pivots, and so into an upper bound on the
inner product. Vectors are scored in falling order of that bound until it is
below the k-th best score found, so the result is exact.

Vectors travel in blocks of a few thousand, and every block of queries meets
every block of vectors. The vectors' blocks are dealt over numbered parts, one
for each block up to the number of shuffle partitions, and each block of queries
goes to every part. So the search spreads over as many tasks, and what is
shuffled grows in proportion to the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS, BLOCK, QUERIES, TOP = 16, 4096, 1024, 5
_PACKED = "dim int, ids binary, vectors binary, distances binary"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of every component; rows with null or non-finite parts are left out."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots]) if len(pivots) else np.zeros((0, len(vectors)))


def _packer(pivots: dict[int, np.ndarray], size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column(0).to_numpy(), batch.column(1)
            lengths = column.value_lengths().to_numpy()
            flat, ends = column.flatten().to_numpy(), np.cumsum(lengths)
            rows = []
            for dim in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dim)
                for at in range(0, len(own), size):
                    some = own[at : at + size]
                    vectors = flat[(ends[some] - dim)[:, None] + np.arange(dim)].astype(np.float64)
                    rows.append((dim, ids[some].tobytes(), vectors.tobytes(), _distances(vectors, pivots.get(dim, vectors[:0])).tobytes()))
            kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["dim", "ids", "vectors", "distances"])
    return pack


def nearest_in_block(query: np.ndarray, to_pivots: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray,
                     norms: np.ndarray, distances: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the block's best ``k`` vectors for a query that score at least ``least``."""
    apart = np.abs(distances - to_pivots[:, None]).max(0) if len(distances) else np.zeros(len(ids))
    squares = norms + query @ query
    # The margin covers the rounding of square roots.
    bound = (squares - apart * apart) / 2 + 1e-9 * squares + 1e-6
    some = np.flatnonzero((bound >= least) & (ids != query_id))
    some = some[np.argsort(-bound[some])]
    found, scores = np.zeros(0, np.int64), np.zeros(0)
    step = 64
    while len(some) and bound[some[0]] >= least:
        now, some = some[:step], some[step:]
        found, scores = np.concatenate([found, ids[now]]), np.concatenate([scores, vectors[now] @ query])
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
        if len(found) == k:
            least = max(least, scores[-1])
        step *= 2
    return found, scores


def _searcher(pivots: dict[int, np.ndarray], pivot_ids: dict[int, np.ndarray], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dim = row["dim"]
                ids, query_ids = (np.frombuffer(row[x], np.int64) for x in ("ids", "query_ids"))
                vectors, queries = (np.frombuffer(row[x], np.float64).reshape(-1, dim) for x in ("vectors", "queries"))
                distances, to_pivots = (np.frombuffer(row[x]).reshape(-1, n) for x, n in (("distances", len(ids)), ("query_distances", len(query_ids))))
                norms = (vectors * vectors).sum(1)
                own = pivots.get(dim, vectors[:0])
                out = []
                for i, query in enumerate(queries):
                    # Pivots are vectors too: the k-th best of them is a score to reach.
                    seen = np.sort((own @ query)[pivot_ids.get(dim, ids[:0]) != query_ids[i]])
                    least = seen[-k] if len(seen) >= k else -np.inf
                    found, scores = nearest_in_block(query, to_pivots[:, i], query_ids[i], ids, vectors, norms, distances, least, k)
                    out.append((np.full(len(found), query_ids[i]), found, scores.astype(np.int64)))
                columns = [np.concatenate([x[j] for x in out]) for j in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])
    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each row of ``queries``, the ``k`` other rows of ``vectors`` with the highest inner product.

    Both have vec_id and vector (integers; sums of products stay exact below
    2**53). Ties go to the smaller vec_id; repeated rows count as one; vectors
    of another length are never compared. Returns query_id, rank, vec_id, score.
    """
    # As many partitions as blocks, so that small tables spread over the cluster too.
    vectors, queries = (x.select("vec_id", "vector").repartition(x.count() // n + 1, "vec_id").dropDuplicates(["vec_id"])
                        for x, n in ((vectors, BLOCK), (queries, QUERIES)))
    # A bounded sample: PIVOTS vectors, spread by a hash of their ids.
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots, pivot_ids = {}, {}
    for dim in {len(r.vector) for r in rows}:
        pivots[dim] = np.array([r.vector for r in rows if len(r.vector) == dim], np.float64).reshape(-1, dim)
        pivot_ids[dim] = np.array([r.vec_id for r in rows if len(r.vector) == dim], np.int64)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(vectors.count() // BLOCK + 1, tasks)
    blocks = vectors.mapInArrow(_packer(pivots, BLOCK), _PACKED).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = queries.mapInArrow(_packer(pivots, QUERIES), _PACKED).select(
        F.col("dim").alias("query_dim"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("distances").alias("query_distances"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("query_part"))
    # Spark takes the queries for as small as before they were repeated for every part, and would broadcast all of them.
    # The number keeps it from merging parts into a few tasks: they are small, but the search in them is long.
    found = blocks.where("dim > 0").repartition(tasks, "part", "dim").join(asked.hint("merge"), F.expr("part = query_part and dim = query_dim")).mapInArrow(
        _searcher(pivots, pivot_ids, k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantised(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
