"""Removing lines that earlier documents already hold, by sharded perfect hash tables.

Every document block lists its distinct lines as hashes. These go to shards by hash, packed, so
that a line on every page costs one entry per block. A shard indexes its lines by a minimal
perfect hash function: each line owns one slot of compact arrays with its fingerprint, the
number of documents that hold it and the first of them. The blocks' lines probe these arrays,
and only lines to be removed travel back.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.words import BASE, WordHasher, mix, text_slices
from tenantlake.session import configure_session, stored

BLOCK_LINES = 500_000
SHARD_LINES = 2_000_000
# Slots offered for each key on a level of the hash function.
ROOM = 1.5


class PerfectHash:
    """A minimal perfect hash function: another slot from 0 to n - 1 for each of n distinct keys, which it doesn't store.

    On every level, keys that meet no other key keep the bit they fall on, and the rest go to
    the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, keys: np.ndarray, fingerprints: np.ndarray):
        self.levels = []
        before = 0
        while len(keys):
            words = int(len(keys) * ROOM) // 64 + 1
            at = self._place(keys, fingerprints, words)
            alone = np.bincount(at, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            left = ~alone[at]
            keys, fingerprints = keys[left], fingerprints[left]

    def _place(self, keys: np.ndarray, fingerprints: np.ndarray, words: int, level: int | None = None) -> np.ndarray:
        turn = len(self.levels) if level is None else level
        mixed = mix(keys + fingerprints * np.uint64(turn) + np.uint64(turn * BASE % 2**64))
        return (mixed % np.uint64(64 * words)).astype(np.int64)

    def slots(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """The slot of each key; keys that were not indexed get any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = self._place(keys[left], fingerprints[left], len(bits), level)
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (bits[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (before[word] + below)[hit]
            left = left[~hit]
        return out


def _lists(values: np.ndarray, edges: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, kind))


def _line_keys(min_chars: int):
    """Trimmed, case-folded lines of whole texts as (document, line number, hash, fingerprint); short ones are left out."""
    hasher, printer = WordHasher(fold_case=True, separators=[10]), WordHasher(fold_case=True, separators=[10])
    printer.table = mix(printer.table + np.uint64(BASE))
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32]] = True

    def keys(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        raw, starts, ends, first = hasher.bounds(texts)
        doc = np.repeat(np.arange(len(texts)), np.diff(first))
        breaks = np.concatenate([[0], np.cumsum(raw == 10)])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts)]
        line = breaks[starts] - breaks[(offsets - offsets[0])[doc]] if len(starts) else starts
        said = np.flatnonzero(~blank[raw])
        low, high = np.searchsorted(said, starts), np.searchsorted(said, ends)
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        full = np.flatnonzero(low < high)
        starts, ends = said[low[full]], said[high[full] - 1] + 1
        long = chars[ends] - chars[starts] >= min_chars
        full, starts, ends = full[long], starts[long], ends[long]
        return doc[full], line[full], hasher.words(raw, starts, ends), printer.words(raw, starts, ends)

    return keys


def _blocks(min_chars: int):
    """Documents by the block: their lines as places in the block's list of distinct lines, which is sorted by hash."""
    def pack(parts: list) -> pa.RecordBatch:
        doc_id, text_id = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        shift = np.cumsum([0, *(len(p[0]) for p in parts)])
        doc = np.concatenate([p[2] + s for p, s in zip(parts, shift)])
        line, key, print_ = (np.concatenate([p[i] for p in parts]) for i in (3, 4, 5))
        order = np.lexsort((doc_id[doc], print_, key))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(key[order]) != 0) | (np.diff(print_[order]) != 0)
        starts = np.flatnonzero(new)
        place = np.empty(len(order), np.int32)
        place[order] = np.cumsum(new) - 1
        holders = np.ones(len(order), np.int64)
        holders[1:] = new[1:] | (np.diff(doc[order]) != 0)
        one = lambda values, kind: _lists(values, np.array([0, len(values)]), kind)
        return pa.record_batch({
            "block": pa.array([uuid.uuid4().bytes], pa.binary()), "n_keys": pa.array([len(starts)], pa.int64()),
            "doc_id": one(doc_id, pa.int64()), "text_id": one(text_id, pa.int64()),
            "doc": one(doc, pa.int32()), "line": one(line, pa.int32()), "place": one(place, pa.int32()),
            "key": one(key[order][starts].view(np.int64), pa.int64()), "print": one(print_[order][starts].view(np.int64), pa.int64()),
            "first": one(doc_id[doc[order][starts]], pa.int64()),
            "count": one(np.add.reduceat(holders, starts) if len(starts) else starts, pa.int32()),
        })

    def run(batches):
        keys, parts = _line_keys(min_chars), []
        for batch in text_slices(batches):
            ids = [batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "text_id")]
            parts.append((*ids, *keys(batch["text"])))
            if sum(len(p[0]) + len(p[2]) for p in parts) >= BLOCK_LINES:
                yield pack(parts)
                parts = []
        if parts:
            yield pack(parts)

    return run


BLOCK = (
    "block binary, n_keys long, doc_id array<long>, text_id array<long>, doc array<int>, line array<int>, place array<int>, "
    "key array<long>, print array<long>, first array<long>, count array<int>"
)
PACK = "shard int, block binary, at int, key array<long>, print array<long>, first array<long>, count array<int>"


def _deal(shards: int):
    """Each block's distinct lines cut into one pack per shard, a range of hashes."""
    edges = np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                values = {c: batch[c][row].values.to_numpy(zero_copy_only=False) for c in ("key", "print", "first", "count")}
                cuts = np.concatenate([[0], np.searchsorted(values["key"].view(np.uint64), edges), [len(values["key"])]])
                used = np.flatnonzero(np.diff(cuts))
                cuts = cuts[np.append(used, shards)] if len(used) else cuts[:1]
                yield pa.record_batch({
                    "shard": pa.array(used, pa.int32()), "block": pa.array([batch["block"][row].as_py()] * len(used), pa.binary()),
                    "at": pa.array(cuts[:-1], pa.int32()),
                    **{c: _lists(v, cuts, pa.int32() if c == "count" else pa.int64()) for c, v in values.items()},
                })

    return run


def _probe(min_documents: int):
    """Index a shard's lines that enough documents hold, and look every pack's lines up; those found return with their first holder."""

    def run(packs: pa.Table) -> pa.Table:
        packs = packs.combine_chunks()
        flat = lambda c: packs[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        key, print_, first, count = flat("key").view(np.uint64), flat("print").view(np.uint64), flat("first"), flat("count")
        order = np.lexsort((print_, key))
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(print_[order]) != 0)]))
        counts, holder = np.add.reduceat(count[order].astype(np.int64), starts), np.minimum.reduceat(first[order], starts)
        often = counts >= min_documents
        keys, prints = key[order][starts][often], print_[order][starts][often]
        index = PerfectHash(keys, prints)
        slots = index.slots(keys, prints)
        fingerprint, holders = np.empty(len(keys), np.uint64), np.empty(len(keys), np.int64)
        fingerprint[slots], holders[slots] = prints, holder[often]

        slot = index.slots(key, print_)
        known = np.flatnonzero(slot >= 0)
        known = known[fingerprint[slot[known]] == print_[known]]
        edges = np.concatenate([[0], np.cumsum(packs["key"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))])
        pack = np.searchsorted(edges, known, "right") - 1
        place = known - edges[pack] + packs["at"].to_numpy()[pack]
        cuts = np.searchsorted(pack, np.arange(packs.num_rows + 1))
        answer = pa.table({"block": packs["block"], "place": _lists(place, cuts, pa.int32()), "first": _lists(holders[slot[known]], cuts, pa.int64())})
        return answer.filter(pa.array(np.diff(cuts) > 0))

    return run


def _removed(answers: pa.Table, blocks: pa.Table) -> pa.Table:
    """Per document of a block, the numbers of its lines whose first holder is an earlier document."""
    column = lambda table, c: table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    doc_id, text_id, doc, line, place = (column(blocks, c) for c in ("doc_id", "text_id", "doc", "line", "place"))
    holder = np.full(int(place.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    holder[column(answers, "place")] = column(answers, "first")
    gone = np.flatnonzero(holder[place] < doc_id[doc])
    docs, starts = np.unique(doc[gone], return_index=True)
    return pa.table({"doc_id": doc_id[docs], "text_id": text_id[docs], "gone": _lists(line[gone], np.append(starts, len(gone)), pa.int32())})


def _kept_lines(batches):
    for batch in text_slices(batches):
        total, removed, kept = [], [], []
        for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist()):
            if gone:
                lines = text.split("\n")
                total.append(len(lines))
                for i in gone:
                    lines[i] = None
                text = "\n".join(line for line in lines if line is not None)
            else:
                total.append(text.count("\n") + 1)
            removed.append(len(gone or ()))
            kept.append(text)
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Remove lines that stand in at least ``min_documents`` documents, except from the one with the smallest id.

    Takes ``doc_id`` (a number that names the document) and ``text``; other columns are ignored.
    Lines end at line feeds. They are the same if they are equal without white space at both
    ends and without regard to the case of A to Z. Lines of fewer than ``min_chars`` characters,
    counted without that white space, always stay, and so do repeats within the first holder.
    Lines are told apart by 128 bits of hashes.

    Returns a row per input row: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``, the
    lines that stay, joined by line feeds. A null or empty text is one empty line. Rows with a
    null id lose nothing and take nothing from others. Repeated rows count as documents of
    their own and are treated alike. An empty table gives an empty result.
    """
    configure_session(docs.sparkSession)
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    blocks = stored(named.where("doc_id is not null").mapInArrow(_blocks(min_chars), BLOCK), "line-blocks")
    shards = max(1, math.ceil((blocks.agg(F.sum("n_keys")).first()[0] or 0) / SHARD_LINES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packs = blocks.select("block", "key", "print", "first", "count").mapInArrow(_deal(shards), PACK)
    answers = packs.groupBy("shard").applyInArrow(_probe(min_documents), "block binary, place array<int>, first array<long>")
    lines = blocks.select("block", "doc_id", "text_id", "doc", "line", "place")
    gone = answers.groupBy("block").cogroup(lines.groupBy("block")).applyInArrow(_removed, "doc_id long, text_id long, gone array<int>")
    gone = gone.groupBy("doc_id", "text_id").agg(F.first("gone").alias("gone"))
    return named.join(gone, ["doc_id", "text_id"], "left").select("doc_id", "text", "gone").mapInArrow(
        _kept_lines, "doc_id long, n_lines long, n_dropped long, kept_text string"
    )
