"""Hard negatives for contrastive training, found by threshold joins over partly indexed vectors.

Every anchor has windows of scores that wait for their best rows. A join at a high threshold
comes first. It indexes of each vector only the leading dimensions: what the others could add
is bounded by their norms, and where that stays below the threshold they are left out. Scores
grow dimension group by dimension group, and a row goes as soon as no anchor can reach its
threshold with the norms that remain. Windows that are not full then meet a lower threshold.

Anchors are worked on in blocks of bounded size, which every task holds; the other vectors
stay where they lie. The Spark driver sees a block's anchors and thresholds, never the results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.session import configure_session, stored, workspace_dir

ANCHOR_BLOCK = 16384
TILE = 256
FOUND = "anchor_id long, window int, vec_id long, score long, rank int"
GROUP = 16
# Thresholds for positives, as shares of an anchor's score with itself, and for negatives, as shares of the positive's score.
POSITIVE_STEPS = (0.5, 0.25, -math.inf)
NEGATIVE_STEPS = (0.95, 0.0)


class Anchors(NamedTuple):
    """Anchors of one vector length, each with windows [low, high] of the scores it looks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """Norm of what follows each dimension group, from the whole vector down to nothing."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], GROUP), axis=1)
    return np.sqrt(np.hstack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1))]))


def matches(asked: np.ndarray, low: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of every pair whose inner product reaches the anchor's threshold ``low``."""
    asked, held = asked.astype(np.float64), held.astype(np.float64)
    heavy = np.argsort(-(asked**2).sum(0), kind="stable")
    asked, held = asked[:, heavy], held[:, heavy]
    rest_asked, rest_held = _remaining(asked), _remaining(held)
    slack = 1e-12 * float(rest_asked.max(initial=0)) * float(rest_held.max(initial=0)) + 1e-6
    groups = rest_asked.shape[1] - 1
    # A row is indexed up to the group after which the norms rule out a match by the rest alone.
    indexed = np.minimum((rest_held * rest_asked.max(0) + slack >= low.min()).sum(1), groups)
    rows = np.argsort(-indexed, kind="stable")
    rows = rows[indexed[rows] > 0]
    scores = np.zeros((len(asked), len(rows)), asked.dtype)
    for g in range(groups):
        n = int(np.searchsorted(-indexed[rows], -g, "left"))
        part = slice(g * GROUP, (g + 1) * GROUP)
        scores[:, :n] += asked[:, part] @ held[rows[:n], part].T
        within = scores[:, :n] + np.outer(rest_asked[:, g + 1], rest_held[rows[:n], g + 1]) + slack >= low[:, None]
        keep = np.concatenate([within.any(0), np.ones(len(rows) - n, bool)])
        if keep.mean() < 0.75:
            rows, scores = rows[keep], scores[:, keep]
    for depth in np.unique(indexed[rows]):
        if depth < groups:  # the dimensions left out of the index, for the rows that are still in question
            at = indexed[rows] == depth
            scores[:, at] += asked[:, depth * GROUP :] @ held[rows[at], depth * GROUP :].T
    anchor, row = np.nonzero(scores >= low[:, None])
    return anchor, rows[row], scores[anchor, row].astype(np.int64)


def best_of_each(window: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each window, ties to smaller ids."""
    order = np.lexsort((ids, -score, window))
    sorted_windows = window[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_windows, sorted_windows) < k]


def _scan(blocks, same_label: bool, k: int):
    """The best ``k`` rows of a task for every window of the anchors."""

    def run(batches):
        found = {}
        low = {width: asked.low.copy() for width, asked in blocks.value.items()}
        for batch in batches:
            widths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for width, asked in blocks.value.items():
                part = batch.filter(pa.array(widths == width))
                if not part.num_rows:
                    continue
                ids, labels = (part[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                held = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, width)
                for start in range(0, len(asked.ids), TILE):
                    tile = slice(start, start + TILE)
                    lowest = low[width][tile].min(1)
                    open_ = np.flatnonzero(lowest < math.inf)
                    if not len(open_):
                        continue
                    a, r, s = matches(asked.vectors[tile][open_], lowest[open_], held)
                    a = start + open_[a]
                    fits = ((asked.labels[a] == labels[r]) == same_label) & (asked.ids[a] != ids[r])
                    a, r, s = a[fits], r[fits], s[fits]
                    windows = asked.low.shape[1]
                    new = [(np.zeros(0, np.int64),) * 3]
                    for w in range(windows):
                        inside = (s >= low[width][a, w]) & (s <= asked.high[a, w])
                        new.append((a[inside] * windows + w, s[inside], ids[r[inside]]))
                    old = found.get((width, start), new[0])
                    merged = [np.concatenate([old[i], *(n[i] for n in new)]) for i in range(3)]
                    best = best_of_each(*merged, k)
                    window, score, row = found[width, start] = tuple(m[best] for m in merged)
                    full = np.flatnonzero(np.bincount(window, minlength=1) == k)
                    last = np.searchsorted(window, full, "right") - 1
                    low[width][full // windows, full % windows] = score[last]
        for (width, _), (window, score, row) in found.items():
            asked, windows = blocks.value[width], blocks.value[width].low.shape[1]
            yield pa.record_batch({
                "anchor_id": pa.array(asked.ids[window // windows]), "window": pa.array((window % windows).astype(np.int32)),
                "vec_id": pa.array(row), "score": pa.array(score),
            })

    return run


def _fill(vectors: DataFrame, blocks: dict[int, Anchors], steps: tuple[float, ...], scale: dict[int, np.ndarray], same_label: bool, k: int) -> list[str]:
    """Folders with the best ``k`` rows of every window, found at thresholds that fall until the window is full or ends."""
    spark = vectors.sparkSession
    window = Window.partitionBy("anchor_id", "window")
    waiting = {width: block.low < math.inf for width, block in blocks.items()}
    folders = []
    for step in steps:
        if not any(w.any() for w in waiting.values()):
            break
        last = step == steps[-1]
        asked = {}
        for width, block in blocks.items():
            low = block.low if last else np.maximum(block.low, np.ceil(scale[width] * step))
            asked[width] = block._replace(low=np.where(waiting[width], low, math.inf))
        shared = spark.sparkContext.broadcast(asked)
        found = vectors.mapInArrow(_scan(shared, same_label, k), "anchor_id long, window int, vec_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(window.orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
        full = F.lit(last) | (F.count(F.lit(1)).over(window) >= k)
        folders.append(workspace_dir(spark, "windows"))
        ranked.withColumn("_full", full).where("_full").drop("_full").write.parquet(folders[-1])
        shared.unpersist()
        if not last:
            done = spark.read.schema(FOUND).parquet(folders[-1]).where("rank = 1").toPandas()
            for width, block in blocks.items():
                mine = done[np.isin(done["anchor_id"], block.ids)]
                waiting[width][np.searchsorted(block.ids, mine["anchor_id"]), mine["window"]] = False
    return folders


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score just below the positive.

    Takes ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are
    ignored. Components count as floor(scale * x), and a row's score is its inner product with
    the anchor, exact while it stays below 2^53. The positives of an anchor (a row where
    ``is_anchor`` holds) are the ``positives`` other rows of its label with the highest scores.
    Its negatives for a positive are the ``negatives`` best rows of other labels whose scores
    are at least ``percent`` per cent of the positive's score and at most equal to it. Fewer
    rows are returned where fewer exist, and ties go to smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Rows with a null id, label or vector, or with null or non-finite
    components, take no part. Vectors meet only vectors of their own length. Of rows that share
    an id, the one with the smallest label and vector counts. An empty table gives no rows.
    """
    spark = configure_session(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    one = F.min(F.struct("label", cells.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asked"))).alias("_one")
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one)
    rows = stored(rows.select("vec_id", F.xxhash64("_one.label").alias("label"), "_one.vector", "_one.asked"), "vectors")
    others = rows.select("vec_id", "label", "vector")

    anchors = rows.where("asked")
    blocks = math.ceil(anchors.count() / ANCHOR_BLOCK)
    near, hard = [], []
    for b in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).orderBy("vec_id").toPandas()
        sides, norms = {}, {}
        for width, part in block.groupby(block["vector"].map(len)):
            held = np.stack(part["vector"]).astype(np.float64)
            any_score = np.full((len(part), 1), math.inf)
            sides[width] = Anchors(part["vec_id"].to_numpy(), part["label"].to_numpy(), held, -any_score, any_score)
            norms[width] = (held**2).sum(1, keepdims=True)
        folders = _fill(others, sides, POSITIVE_STEPS, norms, True, positives)
        near += folders

        best = spark.read.schema(FOUND).parquet(*folders).toPandas()
        windows, tops = {}, {}
        for width, side in sides.items():
            mine = best[np.isin(best["anchor_id"], side.ids)]
            top = np.full((len(side.ids), positives), -1)
            top[np.searchsorted(side.ids, mine["anchor_id"]), mine["rank"] - 1] = mine["score"]
            # No score is both at least a share of a negative score and at most equal to it.
            low = np.where(top >= 0, -(-top * percent // 100), math.inf)
            windows[width], tops[width] = side._replace(low=low, high=top.astype(np.float64)), top
        hard += _fill(others, windows, NEGATIVE_STEPS, tops, False, negatives)

    found = lambda folders: spark.read.schema(FOUND).parquet(*folders) if folders else spark.createDataFrame([], FOUND)
    positive = found(near).select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    negative = found(hard).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return negative.join(positive, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
