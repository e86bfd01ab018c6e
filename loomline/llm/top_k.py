"""Exact top-k search by inner product in three phases with a uniform threshold.

The dimensions are dealt over a few slices, and a score is the sum of its slices' local
scores.  Vectors and queries meet in blocks:

1. every block lists the best local scores of each slice and the totals of the vectors on
   those lists; the (k + 1)-th best total of a query over all blocks is its cutoff, which
   its true k-th score cannot miss;
2. the cutoffs go back to all blocks.  A vector that reaches the cutoff must exceed an
   equal share of it in some slice, so only such vectors whose known local scores can still
   add up to the cutoff are looked at;
3. their scores are resolved exactly, in whole numbers, where both vectors already are.  A block
   sends out its k + 1 best per query, which are then ranked.

Equal vectors are searched once: only their k + 1 smallest ids can appear in a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.session import new_work_dir

BLOCK_VECTORS = 2048
BLOCK_QUERIES = 512
#: Blocks of vectors that share one copy of the queries: one each in tables of few blocks, so that all cores have work.
GROUP_BLOCKS, LEAST_GROUPS = 16, 64
SLICES = 4


def whole_components(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` per component; null for a vector that is null or holds a null or non-finite component."""
    usable = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(embedding.isNotNull() & usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and zero-padded components of a list of (id, components)."""
    components = rows.field("components")
    sizes = np.diff(components.offsets.to_numpy())
    out = np.zeros((len(rows), max(1, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = components.flatten().to_numpy()
    return rows.field("id").to_numpy(), out


def _local_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores per slice, query and vector; missing dimensions count as zero."""
    d = min(queries.shape[1], vectors.shape[1])
    return np.stack([queries[:, i:d:SLICES] @ vectors[:, i:d:SLICES].T for i in range(SLICES)])


def best_totals(local: np.ndarray, k: int) -> np.ndarray:
    """Per query the k best totals among the vectors that lead some slice's list."""
    k = min(k, local.shape[2])
    leaders = np.concatenate(np.argpartition(-local, k - 1, axis=2)[:, :, :k], axis=1)
    leaders.sort(axis=1)
    totals = np.take_along_axis(local.sum(axis=0), leaders, axis=1)
    totals[:, 1:][leaders[:, 1:] == leaders[:, :-1]] = -np.inf
    return -np.sort(-totals, axis=1)[:, :k]


def sufficient(local: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
    """Marks the vectors that may reach each query's cutoff, judged by thresholds alone."""
    least = local.min(axis=2)
    share = least + (cutoff - least.sum(axis=0)) / SLICES
    reached = local >= share[:, :, None]
    bound = np.where(reached, local, share[:, :, None]).sum(axis=0)
    return reached.any(axis=0) & (bound >= cutoff[:, None] - 1e-6 * np.abs(cutoff[:, None]))


def exact_best(queries: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, found: np.ndarray, n: int):
    """Of the pairs marked in ``found``, the ``n`` best per query: query and vector numbers, and scores."""
    q, v = np.nonzero(found)
    d = min(queries.shape[1], vectors.shape[1])
    scores = np.empty(len(q), np.int64)
    for at in range(0, len(q), BLOCK_VECTORS):
        part = slice(at, at + BLOCK_VECTORS)
        scores[part] = (queries[q[part], :d].astype(np.int64) * vectors[v[part], :d].astype(np.int64)).sum(axis=1)
    order = np.lexsort((vec_ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < n
    return q[best], v[best], scores[best]


def _meet(vectors: DataFrame, queries: DataFrame, n_vectors: int, n_queries: int) -> DataFrame:
    """One row per pair of a block of vectors and a block of queries.

    The queries are copied to every group of blocks.  These copies outgrow the table they come from
    by far, which Spark's estimate does not see, so the join is told to shuffle and not to broadcast them.
    """
    n_blocks = max(1, math.ceil(n_vectors / BLOCK_VECTORS))
    n_groups = max(min(n_blocks, LEAST_GROUPS), math.ceil(n_blocks / GROUP_BLOCKS))
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    held = (
        vectors.select("id", "components", block.alias("block"), (block % n_groups).alias("group"))
        .repartition("group")
        .groupBy("group", "block")
        .agg(F.collect_list(F.struct("id", "components")).alias("vectors"))
    )
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(n_queries / BLOCK_QUERIES)))).alias("query_block"))
        .agg(F.collect_list(F.struct("id", "components", "cutoff")).alias("queries"))
        .select("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))).alias("group"))
    )
    return asked.join(held.hint("merge"), "group").select("vectors", "queries", "block")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best ``vectors`` of every row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``components`` (whole numbers below 2**24 in size).
    Rows with null components take no part, repeated rows count once, and a query's own id
    is never among its results.  Ties go to the smaller ``vec_id``; a query with fewer
    than k candidates gets all of them.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "top-k")
    copies = Window.partitionBy("components").orderBy("vec_id")
    vectors.where("components is not null").select("vec_id", "components").distinct().withColumn(
        "copy", F.row_number().over(copies)
    ).where(F.col("copy") <= k + 1).groupBy("components").agg(
        F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids")
    ).write.parquet(f"{folder}/vectors")
    queries.where("components is not null").select(F.col("vec_id").alias("id"), "components").distinct().write.parquet(
        f"{folder}/queries"
    )
    held, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    n_vectors, n_queries = held.count(), asked.count()

    # The lists of a query are merged in shares, then over the shares.
    shares = math.isqrt(n_vectors // BLOCK_VECTORS) + 1

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vs, qs, block in zip(batch["vectors"], batch["queries"], batch["block"].to_pylist()):
                ids, components = _matrix(qs.values)
                totals = best_totals(_local_scores(components, _matrix(vs.values)[1]), k + 1)
                yield pa.RecordBatch.from_pydict(
                    {"id": ids, "share": np.full(len(ids), block % shares), "totals": pa.array(totals.tolist(), pa.list_(pa.float64()))}
                )

    first = _meet(held, asked.withColumn("cutoff", F.lit(0.0)), n_vectors, n_queries).mapInArrow(
        lists, "id long, share long, totals array<double>"
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("totals")), asc=False), 1, k + 1).alias("totals")
    cutoffs = (
        first.groupBy("id", "share").agg(merged).groupBy("id").agg(merged)
        .select("id", F.coalesce(F.get("totals", F.lit(k)), F.lit(float("-inf"))).alias("cutoff"))
    )

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vs, qs in zip(batch["vectors"], batch["queries"]):
                (ids, components), (vec_ids, others) = _matrix(qs.values), _matrix(vs.values)
                cutoff = qs.values.field("cutoff").to_numpy()
                open_ended = np.isneginf(cutoff)
                local = _local_scores(components, others)
                found = sufficient(local, np.where(open_ended, 0, cutoff))
                found &= local.sum(axis=0) >= (cutoff - 1e-6 * np.abs(np.where(open_ended, 0, cutoff)))[:, None]
                found[open_ended] = True
                q, v, scores = exact_best(components, others, vec_ids, found, k + 1)
                yield pa.RecordBatch.from_pydict({"query_id": ids[q], "id": vec_ids[v], "score": scores})

    left = _meet(held, asked.join(cutoffs, "id"), n_vectors, n_queries).mapInArrow(entries, "query_id long, id long, score long")
    scored = (
        left.join(held.select("id", "ids"), "id")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where(F.col("vec_id") != F.col("query_id"))
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("components")
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
