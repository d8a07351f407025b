"""Near-duplicate documents by similarity sketches, banding and exact verification.

Each document becomes its set of distinct word shingles. A sketch of the set has
a fixed number of coordinates, filled in rounds: a round hashes every shingle to
one coordinate, which keeps the smallest value of its earliest round; once as many
rounds as coordinates have passed, each further round fills one coordinate from
all shingles. So every coordinate is filled however small the set, and two
coordinates agree with a probability equal to the sets' Jaccard similarity, with
less spread than independent minima. Documents that agree on a whole band of
coordinates are candidates, and each candidate pair is confirmed on its full sets.

Documents with equal sets are one class from the start. In a bucket of candidates
the member with most company is compared with all others first; whatever one
comparison has joined needs no other, so a bucket of mutual near copies costs one
pair per member, not one per pair. Buckets that still hold unjoined members go
round again with further members until every pair is either joined or compared; bitmaps
of the sets rule out most pairs that are not similar enough before the sets are read.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.llm.words import WordHasher, mix, text_slices, window_starts
from tenantlake.operators.components import connected_components
from tenantlake.session import configure_session, stored

# 32 bands of 5 coordinates miss a pair of similarity 0.8 about three times in a million.
BANDS, BAND_ROWS = 32, 5
# Parities of the shingles in each of 512 hash classes: a bound on how far two sets differ.
BITMAP_WORDS = 8
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(hasher: WordHasher, texts: pa.LargeStringArray, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    words, first = hasher(texts)
    starts = window_starts(first, size)
    shingles = hasher.runs(words, starts, starts + size)
    at = np.searchsorted(starts, first)
    sets = []
    for i, n in enumerate(np.diff(first)):
        if 0 < n < size:
            sets.append(hasher.runs(words, first[i : i + 1], first[i + 1 : i + 2]))
        else:
            sets.append(np.unique(shingles[at[i] : at[i + 1]]))
    return sets


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set; rows of empty sets stay EMPTY."""
    out = np.full((len(sets), size), EMPTY)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    item = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for r in range(2 * size):
        if not len(row):
            break
        value = mix(item + np.uint64((r + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        bin_ = (value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if r < size else np.uint64(r - size)
        value = (np.uint64(r) << np.uint64(48)) | (mix(value) >> np.uint64(16))
        np.minimum.at(out.reshape(-1), row * size + bin_.astype(np.int64), value)
        open_ = (out == EMPTY).any(axis=1)[row]
        row, item = row[open_], item[open_]
    return out


def _sketches(shingle: int):
    def run(batches):
        hasher = WordHasher(fold_case=True)
        for batch in text_slices(batches):
            sets = shingle_sets(hasher, batch["text"], shingle)
            coordinates = sketch(sets, BANDS * BAND_ROWS).reshape(len(sets), BANDS, BAND_ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), BANDS)).copy()
            for r in range(BAND_ROWS):
                bands = mix(bands + coordinates[:, :, r])
            digest = [(int(np.add.reduce(s)), int(np.bitwise_xor.reduce(mix(s)))) for s in sets]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_sum": pa.array(np.array([d[0] for d in digest], np.uint64).view(np.int64)),
                "set_xor": pa.array(np.array([d[1] for d in digest], np.uint64).view(np.int64)),
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
            })

    return run


def _full_sets(shingle: int):
    def run(batches):
        hasher = WordHasher(fold_case=True)
        for batch in text_slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(hasher, batch["text"], shingle)]
            ends = np.cumsum([0, *map(len, sets)])
            bits = np.stack([np.bincount(s & (64 * BITMAP_WORDS - 1), minlength=64 * BITMAP_WORDS) & 1 for s in sets]).astype(np.uint8)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets))),
                "bitmap": pa.array(list(np.packbits(bits, axis=1).view(np.int64)), pa.list_(pa.int64())),
            })

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (pivot, member) whose sets have at least ``percent`` similarity."""
    member = sets.select(F.col("doc_id").alias("member"), F.col("shingles").alias("ms"))
    pivot = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("ps"))
    both = F.size(F.array_intersect("ms", "ps"))
    return (
        pairs.join(member, "member").join(pivot, "pivot")
        .where(100 * both >= percent * (F.size("ms") + F.size("ps") - both)).select("pivot", "member")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (a number that names the document) and ``text``; other columns
    are ignored. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over such links, itself included)
    and ``kept`` (true for that smallest one). Words are compared without regard to
    the case of A-Z. Null and blank texts have no shingles and are linked with
    nothing. Rows with a null id are linked with nothing, have a null component and
    are kept. Repeated rows get equal results. An empty table gives an empty result.
    """
    configure_session(docs.sparkSession)
    schema = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(named.mapInArrow(_sketches(shingle), schema), "sketches")

    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_sum", "set_xor").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("c"))
    buckets = classes.select("c.doc_id", F.col("c.n_shingles").alias("n"), F.explode("c.bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(crowded, "bucket"), "buckets")
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    members = members.drop("size").join(company, "doc_id").withColumn("component", F.col("doc_id"))

    sets = stored(named.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_full_sets(shingle), "doc_id long, shingles array<long>, bitmap array<long>"), "shingles")
    members = stored(members.join(sets.select("doc_id", "bitmap"), "doc_id"), "buckets")
    components, pivots = None, 4
    while not members.isEmpty():
        order = Window.partitionBy("bucket").orderBy(F.desc("company"), "doc_id")
        chosen = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots)
        pivot = chosen.select("bucket", F.col("doc_id").alias("pivot"), F.col("n").alias("pn"), F.col("bitmap").alias("pb"), F.col("component").alias("pc"))
        # Each differing bit takes a differing shingle, and sets this similar differ in few.
        differing = reduce(add, (F.bit_count(F.get("bitmap", F.lit(i)).bitwiseXOR(F.get("pb", F.lit(i)))) for i in range(BITMAP_WORDS)))
        possible = differing * (100 + percent) <= (F.col("n") + F.col("pn")) * (100 - percent)
        pairs = members.join(pivot, "bucket").where((F.col("component") != F.col("pc")) & possible)
        found = _confirmed(pairs.select("pivot", F.col("doc_id").alias("member")).distinct(), sets, percent)
        # What earlier rounds have joined goes on as one link for each document.
        links = found if components is None else found.union(components.select("component", "node"))
        components = stored(connected_components(links, "pivot", "member"), "components")
        # A pivot has met its whole bucket; what is left matters only where two components remain.
        rest = members.join(chosen.select("bucket", "doc_id"), ["bucket", "doc_id"], "left_anti").drop("component")
        rest = rest.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        split = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        members = stored(rest.join(split, "bucket", "left_semi"), "buckets")
        pivots = 1000

    classes = classes.select("set_sum", "set_xor", F.col("c.doc_id").alias("node"))
    if components is not None:
        classes = classes.join(components, "node", "left")
    else:
        classes = classes.withColumn("component", F.col("node"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("bands").join(classes, ["set_sum", "set_xor"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document (by doc_id) of each group of near duplicates."""
    dropped = near_duplicates(docs, shingle, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
