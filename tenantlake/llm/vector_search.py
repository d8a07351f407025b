"""Exact nearest vectors by inner product, with a vector-approximation file.

Each vector is cut to one byte per component, the number of its cell. Blocks of queries
meet blocks of cells, never of exact vectors: a scan over the cells bounds each inner
product from below and above, and only vectors that may still be among the best go on.
Their exact vectors are read from the highest possible score down: first as many as are
wanted, then those that could still beat the last of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.session import configure_session, stored

QUERY_BLOCK = 16_384
CELL_BLOCK = 131_072
CELL_BITS = 7  # and a sign
BOUNDS_AT_ONCE = 4_000_000


def possible_best(queries: np.ndarray, query_ids: np.ndarray, cells: np.ndarray, shifts: np.ndarray, ids: np.ndarray, k: int) -> list[pd.DataFrame]:
    """Per query, the vectors that may be among its k best, with the lowest and highest score each can have.

    A component lies between cell * 2^shift and the start of the next cell.
    """
    size = 2.0**shifts
    corners, width = cells.astype(np.float64).T * size, size - 1
    widest = float(np.abs(corners).max(initial=0)) + float(size.max(initial=0))
    out, step = [], max(1, BOUNDS_AT_ONCE // max(1, len(ids)))
    for at in range(0, len(queries), step):
        some, own = queries[at : at + step].astype(np.float64), query_ids[at : at + step]
        slack = some.shape[1] * float(np.abs(some).max(initial=0)) * widest * 2.0**-50  # rounding of very large scores
        corner = some @ corners
        lowest = corner + np.minimum(some, 0).sum(1, keepdims=True) * width - slack
        highest = corner + np.maximum(some, 0).sum(1, keepdims=True) * width + slack
        itself = own[:, None] == ids
        lowest[itself] = highest[itself] = -np.inf
        certain = np.partition(lowest, len(ids) - k, axis=1)[:, len(ids) - k, None] if len(ids) > k else -np.inf
        q, v = np.nonzero((highest >= certain) & ~itself)
        out.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[v], "lowest": lowest[q, v], "highest": highest[q, v]}))
    return out


def _scan(k: int):
    def run(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "lowest": [], "highest": []})]
        if len(queries) and len(held):
            stack = lambda column, kind: np.stack(column).astype(kind).reshape(len(column), -1)
            found += possible_best(stack(queries["whole"], np.int64), queries["vec_id"].to_numpy(), stack(held["cells"], np.int8), held["shift"].to_numpy(), held["vec_id"].to_numpy(), k)
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row where ``is_query`` holds, among all rows but its own.

    Takes ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Components count as floor(scale * x), and scores are exact whole numbers
    as long as they fit 64 bits. Returns ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score`` and ``n_read``, how many exact vectors were read for the query; ties go to
    the smaller vec_id, and a query with fewer than ``k`` others gets them all. Vectors
    that are null or hold null or non-finite components take no part, nor do rows with a
    null id. Vectors meet only vectors of their own length. Repeated rows count once.
    """
    configure_session(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = vectors.withColumn("asked", F.coalesce(is_query, F.lit(False))).where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole"), "asked").dropDuplicates(["vec_id"])
    largest = F.array_max(F.transform("whole", lambda x: F.greatest(x, -x - 1)))
    bits = F.when(largest > 0, F.length(F.bin(largest))).otherwise(0)
    rows = rows.withColumn("shift", F.greatest(bits - CELL_BITS, F.lit(0))).withColumn("cells", F.expr("transform(whole, x -> cast(shiftright(x, shift) as tinyint))"))
    rows = stored(rows.withColumn("width", F.size("whole")), "vector-cells")

    # Of equal vectors only the first k can be among the best, or k + 1 where one of them is the query itself.
    copies = F.row_number().over(Window.partitionBy("whole").orderBy("vec_id"))
    held = stored(rows.select("vec_id", "whole", "width", "shift", "cells", copies.alias("copy")).where(F.col("copy") <= k + 1), "distinct-cells")
    queries = rows.where("asked").select("vec_id", "whole", "width")
    across, down = max(1, math.ceil(held.count() / CELL_BLOCK)), max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def deal(side: DataFrame, blocks: int, times: int, own: str, other: str):
        block, every = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own), F.sequence(F.lit(0), F.lit(times - 1)).cast("array<long>")
        return side.select("*", block, F.explode(every).alias(other)).groupBy("width", "v", "q")

    asked, scanned = deal(queries, down, across, "q", "v"), deal(held.select("vec_id", "width", "shift", "cells"), across, down, "v", "q")
    bounds = asked.cogroup(scanned).applyInPandas(_scan(k), "query_id long, vec_id long, lowest double, highest double")
    bounds = stored(bounds, "score-bounds")
    by_low = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("lowest")))
    certain = bounds.select("query_id", "lowest", by_low.alias("place")).where(F.col("place") <= k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("lowest")).alias("certain"))
    possible = bounds.join(certain, "query_id").where("certain is null or highest >= certain").select("query_id", "vec_id", "highest")

    def exact(pairs: DataFrame) -> DataFrame:
        read = pairs.join(held.select("vec_id", F.col("whole").alias("b")), "vec_id").join(queries.select(F.col("vec_id").alias("query_id"), F.col("whole").alias("a")), "query_id")
        return read.select("query_id", "vec_id", F.expr("aggregate(zip_with(a, b, (x, y) -> x * y), 0L, (s, x) -> s + x)").alias("score"))

    by_high = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("highest"), "vec_id"))
    possible = stored(possible.withColumn("place", by_high), "possible-vectors")
    first = stored(exact(possible.where(F.col("place") <= k)), "first-scores")
    last = first.groupBy("query_id").agg(F.min("score").alias("last"))
    further = exact(possible.where(F.col("place") > k).join(last, "query_id").where("highest >= last"))
    read = first.union(further)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = read.select("*", place.alias("rank"), F.count("*").over(Window.partitionBy("query_id")).alias("n_read"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "n_read")
