"""Nearest vectors by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform)
turns each unit vector, and the signed axis nearest to it is its bucket; every
table has a rotation of its own. A query looks into the buckets of its nearest
axes in all tables, and the vectors found there are ranked by their exact inner
products. Vectors of very different norms are hashed apart, and queries that meet
too few vectors are compared with all. Each task indexes and searches its share of the vectors for a block
of queries; only the best of each share are moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.llm.batches import BEST, best_batch, merge_best
from centrik.session import new_run_dir
from centrik.sources.tables import read_table

NEAREST = 20
TABLES = 12
PROBED = 3 / 32  # share of a table's buckets that a query looks into
BLOCK_QUERIES = 20_000  # queries that tasks hold at once
TOGETHER = 256
FEW = 1000  # vectors of similar norm that every query is compared with
SEED = 11


@dataclass(frozen=True)
class Rotations:
    """Random signs, [table, round, coordinate], for vectors padded to a power
    of two. `longest` has the largest norm of each range of norms in order,
    which the range's shorter vectors are filled up to; `few` marks ranges so
    small that they are not hashed."""

    signs: np.ndarray
    longest: np.ndarray
    few: np.ndarray

    def norm_range(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.sqrt((vectors**2).sum(axis=1))
        return np.minimum(np.searchsorted(self.longest, norms * (1 - 1e-9)), len(self.longest) - 1)

    def axes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Inner product of each rotated vector with all signed axes."""
        out = np.zeros((len(vectors), self.signs.shape[2]))
        out[:, : vectors.shape[1]] = vectors
        for signs in self.signs[table]:
            out = hadamard(out * signs)
        return np.concatenate([out, -out], axis=1)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, keeping lengths."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def make_rotations(dimension: int, ranges: list[tuple[float, float, int]], tables: int = TABLES, seed: int = SEED) -> Rotations:
    """Rotations for ranges of norms (longest, shortest, number of vectors), with
    room for a filling coordinate if norms differ within a range."""
    longest, shortest, n = (np.array(x) for x in zip(*sorted(ranges)))
    needed = dimension + bool((shortest < 0.999 * longest).any())
    size = 1 << max(1, (needed - 1).bit_length())
    return Rotations(np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size)), longest, n <= FEW)


def _filled(vectors: np.ndarray, rotations: Rotations) -> np.ndarray:
    """Candidates with a coordinate more that makes all norms of a range equal,
    so that there the largest inner product is also the smallest angle."""
    if vectors.shape[1] == rotations.signs.shape[2]:
        return vectors
    rest = np.sqrt(np.maximum(rotations.longest[rotations.norm_range(vectors)] ** 2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties to the smaller id."""
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


class Searcher:
    """Keeps the nearest candidates found so far for a block of queries."""

    def __init__(self, rotations: Rotations, ids: np.ndarray, vectors: np.ndarray, k: int, probed: float) -> None:
        self.rotations, self.ids, self.vectors, self.k = rotations, ids, vectors, k
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
        buckets = 2 * rotations.signs.shape[2]
        probes = max(1, round(probed * buckets))
        self.probed = np.zeros((len(rotations.signs), len(ids), buckets), dtype=bool)
        for table, hit in enumerate(self.probed):
            nearest = np.argpartition(-rotations.axes(vectors, table), probes - 1, axis=1)[:, :probes]
            np.put_along_axis(hit, nearest, True, axis=1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Looks for nearer candidates among more vectors."""
        filled = _filled(vectors, self.rotations)
        bucket = [self.rotations.axes(filled, t).argmax(axis=1) for t in range(len(self.probed))]
        always = self.rotations.few[self.rotations.norm_range(vectors)]
        for a in range(0, len(self.ids), TOGETHER):
            met = np.tile(always, (len(self.ids[a : a + TOGETHER]), 1))
            for probed, own in zip(self.probed, bucket):
                met |= probed[a : a + TOGETHER].take(own, axis=1)
            for q, row in enumerate(met, start=a):
                at = np.flatnonzero(row & (ids != self.ids[q]))
                if len(at):
                    score = (vectors[at] * self.vectors[q]).sum(axis=1)
                    known, best = self.found[q]
                    both, scores = np.append(known, ids[at]), np.append(best, score)
                    keep = _best(both, scores, self.k)
                    self.found[q] = both[keep], scores[keep]


def _vectors(batch: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    return batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = NEAREST, tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """The k rows with the largest inner product for each query row, as far as
    hashing finds them: query_id, rank (from 1), vec_id, score. Every query gets
    k rows, or all others if there are fewer.

    `table` has vec_id and embedding. Vectors that are null, zero, of another
    length than most, or hold null or non-finite values take no part, nor do
    rows without vec_id; a query is never its own neighbour. Queries are
    searched in blocks, so their number is not bounded.
    """
    spark = table.sparkSession
    values = F.col("embedding").cast("array<double>")
    rows = table.where(F.col("vec_id").isNotNull() & is_query.isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"), is_query.alias("is_query"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows = rows.where(finite & (norm > 0))
    ranges = rows.groupBy(F.size("embedding").alias("dimension"), F.floor(F.log2(norm)).alias("range")).agg(F.max(norm).alias("longest"), F.min(norm).alias("shortest"), F.count("*").alias("n"), F.count_if("is_query").alias("queries"))
    sizes = ranges.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("queries").alias("queries"), F.collect_list(F.struct("longest", "shortest", "n")).alias("ranges")).orderBy(F.desc("n"), "dimension").first()
    if sizes is None or not sizes["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = sizes["dimension"]
    rows = rows.where(F.size("embedding") == dimension)
    rotations = make_rotations(dimension, [tuple(r) for r in sizes["ranges"]], tables)
    path = new_run_dir(spark, "nearest-vectors")
    blocks = -(-sizes["queries"] // BLOCK_QUERIES)

    def search(ids: np.ndarray, vectors: np.ndarray, rotations: Rotations, probed: float, to: str) -> DataFrame:
        shared, parts = spark.sparkContext.broadcast((ids, vectors)), vars(rotations)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = None
            for batch in batches:
                if searcher is None:
                    searcher = Searcher(Rotations(**parts), *shared.value, k, probed)
                if batch.num_rows:
                    searcher.search(*_vectors(batch, dimension))
            if searcher is not None:
                yield best_batch(searcher.ids, searcher.found)

        rows.select("vec_id", "embedding").mapInArrow(run, BEST).write.parquet(to)
        return spark.read.schema(BEST).parquet(to)

    found = spark.createDataFrame([], BEST)
    for block in range(blocks):
        mine = rows.where(F.col("is_query") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).dropDuplicates(["vec_id"])
        asked = mine.select("vec_id", "embedding").toArrow().combine_chunks()
        if not asked.num_rows:
            continue
        ids, vectors = _vectors(asked.to_batches()[0], dimension)
        hashed = search(ids, vectors, rotations, probed, f"{path}/{block}-hashed")
        full = hashed.groupBy("query_id").agg(F.sum(F.size("best")).alias("n")).where(F.col("n") >= k).select("query_id").toArrow()
        short = ~np.isin(ids, full.column(0).to_numpy())
        if short.any():  # these look into all buckets of one table
            every = search(ids[short], vectors[short], replace(rotations, signs=rotations.signs[:1]), 1.0, f"{path}/{block}-all")
            hashed = hashed.join(every.select("query_id").distinct(), "query_id", "left_anti").union(every)
        found = found.union(hashed)
    return merge_best(found, k, "vec_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
