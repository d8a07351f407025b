"""Removing passages that an earlier document already holds: seed and extend.

Seeds are winnowed anchors: of every window of ``window`` words the ten-word run
with the smallest hash. A window and its copy elsewhere always choose the same
anchor, so documents are joined on anchors only, one for about every twenty words.

Each anchor is then extended both ways over all windows that chose it. If this whole
extension also stands in an earlier document, all its windows are repeats. Anchors at
the edge of a repeat extend differently in different documents; there the windows
are compared one by one. Windows that touch or overlap merge into maximal repeats.
A passage shared by any number of documents costs a row for each holder, never a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.words import WordHasher, text_slices, window_starts
from tenantlake.session import configure_session, stored

ANCHOR_WORDS = 10


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For every position the smallest of the next ``width`` values, itself included."""
    best, have = values, 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[: len(best) - step], best[step:])
        have += step
    return best


def _anchors(window: int, anchor: int):
    def run(batches):
        hasher = WordHasher()
        for batch in text_slices(batches):
            words, first = hasher(batch["text"])
            begin = window_starts(first, window)
            if not len(begin):
                continue
            at = np.arange(len(words) - anchor + 1)
            grams = hasher.runs(words, at, at + anchor)
            # The upper bits order the anchors, the position settles ties: the leftmost one wins.
            ranked = (grams >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
            chosen = (smallest_ahead(ranked, window - anchor + 1)[begin] & np.uint64((1 << 28) - 1)).astype(np.int64)
            doc = np.searchsorted(first, begin, "right") - 1
            new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])]))
            count = np.diff(np.append(new, len(begin)))
            start, pick, owner = begin[new], chosen[new], doc[new]
            whole = hasher.runs(words, start, start + count + window - 1) + (pick - start).astype(np.uint64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(owner)),
                "anchor": pa.array(grams[pick].view(np.int64)),
                "extension": pa.array(whole.view(np.int64)),
                "start": pa.array(start - first[owner], pa.int32()),
                "count": pa.array(count, pa.int32()),
            })

    return run


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and count of every (start, count) pair in a column of pair lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.repeat(np.arange(len(column)), np.nan_to_num(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)).astype(int))
    pairs = column.flatten()
    return rows, *(pairs.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))


def _windows(window: int):
    def run(batches):
        hasher = WordHasher()
        for batch in text_slices(batches):
            words, first = hasher(batch["text"])
            row, start, count = _spans(batch["spans"])
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start, row = np.repeat(start, count) + offset, np.repeat(row, count)
            at = first[row] + start
            inside = at + window <= first[row + 1]
            at, row, start = at[inside], row[inside], start[inside]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row)),
                "passage": pa.array(hasher.runs(words, at, at + window).view(np.int64)),
                "start": pa.array(start, pa.int32()),
            })

    return run


def _kept_words(window: int):
    def run(batches):
        for batch in text_slices(batches):
            row, start, count = _spans(batch["spans"])
            edge = np.searchsorted(row, np.arange(batch.num_rows + 1))
            total, removed, kept = [], [], []
            for i, text in enumerate(batch["text"]):
                words = text.as_py().encode().split()
                s, c = start[edge[i] : edge[i + 1]], count[edge[i] : edge[i + 1]]
                total.append(len(words))
                if len(s):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, np.minimum(s, len(words)), 1)
                    np.add.at(change, np.minimum(s + c + window - 1, len(words)), -1)
                    words = [w for w, gone in zip(words, np.cumsum(change)) if not gone]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    return run


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also stand in a document with a smaller id.

    Takes ``doc_id`` (a number that names the document) and ``text``; other columns
    are ignored. Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed``
    and ``kept_text``, the kept words joined by blanks. Windows are judged on the
    texts as given, not on what is left of them. The first holder of a passage keeps
    it, and so do repeats within one document. Null texts have no words. Rows with a
    null id lose nothing and take nothing from others. Repeated rows are treated
    alike. An empty table gives an empty result.
    """
    configure_session(docs.sparkSession)
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = stored(
        named.where("doc_id is not null").mapInArrow(_anchors(window, min(ANCHOR_WORDS, window)), "doc_id long, anchor long, extension long, start int, count int"),
        "anchors",
    )
    extensions = anchors.groupBy("anchor", "extension").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
    seeds = extensions.groupBy("anchor").agg(F.min("holder").alias("low"), F.max("last").alias("high"), F.count(F.lit(1)).alias("ways"))
    shared = extensions.drop("last").join(seeds.where("low < high").select("anchor", "ways"), "anchor")
    seeded = stored(anchors.join(shared, ["anchor", "extension"]).select("doc_id", "start", "count", "holder", "ways"), "seeds")

    span = F.collect_list(F.struct("start", "count")).alias("spans")
    edges = seeded.where("doc_id = holder and ways > 1").groupBy("doc_id").agg(span)
    passages = stored(named.join(edges, "doc_id").mapInArrow(_windows(window), "doc_id long, passage long, start int"), "passages")
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    single = passages.join(first, "passage").where("doc_id > holder").select("doc_id", "start", F.lit(1).alias("count"))

    repeats = seeded.where("doc_id > holder").select("doc_id", "start", "count").union(single).groupBy("doc_id").agg(span)
    return named.join(repeats, "doc_id", "left").mapInArrow(_kept_words(window), "doc_id long, n_words long, n_removed long, kept_text string")
