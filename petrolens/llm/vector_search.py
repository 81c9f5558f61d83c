"""The nearest embeddings of many queries, exactly.

Queries and candidates are dealt into blocks of bounded size.  Each task takes
one block of each and searches them with two cover trees; the blocks' best
scores are merged per query, with a limit before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from petrolens.llm.cover_tree import Search
from petrolens.sources.tables import read_table

K = 5
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
SCALE = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    inside = np.arange(sizes.max(initial=0)) < sizes[:, None]
    rows = np.zeros(inside.shape)
    rows[inside] = np.asarray(lists.flatten())
    return rows


def highest_products(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; fewer if there are fewer candidates.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers as
    doubles).  Equal scores go to the smaller id.  A query is not compared with
    rows that have its own id.  Repeated rows count once; rows without an id or
    vector take no part.  Vectors of different length are compared as if the
    shorter one ended in zeros.  Scores are exact; the job fails if one could
    pass 64 bits."""
    queries, vectors = (t.select("vec_id", "vector").dropna().distinct() for t in (queries, vectors))
    n_queries, n_vectors = (max(1, -(-t.count() // size)) for t, size in ((queries, QUERY_BLOCK), (vectors, CANDIDATE_BLOCK)))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in a block of its own table, once for each block of the other."""
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        q, v = _matrix(asked["vector"]), _matrix(held["vector"])
        width = max(q.shape[1], v.shape[1])
        q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
        ids = np.asarray(asked["vec_id"])
        result = Search(q, ids, v, np.asarray(held["vec_id"]), k)
        real = result.scores != Search.NONE
        return pa.table({"query_id": np.repeat(ids, real.sum(axis=1)), "vec_id": result.found[real],
                         "score": result.scores[real].astype(np.int64)})

    pairs = dealt(queries, "q", n_queries, "v", n_vectors).groupBy("q", "v").cogroup(
        dealt(vectors, "v", n_vectors, "q", n_queries).groupBy("q", "v"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component in steps of 1/256; without vectors that are NULL
    or hold a component that is NULL, infinite or not a number."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings most like each one whose id is divisible by 50."""
    vectors = quantised(read_table(spark, source_dir, "embeddings"))
    return highest_products(vectors.where("vec_id % 50 = 0"), vectors)
