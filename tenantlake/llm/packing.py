"""Packing tokenised texts into training sequences: vector bin packing by dot product.

A sequence has room for so many tokens, segments and loss-bearing tokens at once. Of
the pieces at hand that fit, the next one in is that whose needs point most in the
direction of the room left (the largest dot product), which keeps all three limits in
balance. Where nothing fits, the largest piece is cut to size. Sequences end at the
full length or at a power of two, so none needs padding.

Every task packs the texts of its own partition, piece by piece from a bounded pool.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.tokens import WordEncoder, worker_memory
from tenantlake.llm.words import text_slices
from tenantlake.session import configure_session

END_OF_TEXT = 1
POOL_PIECES, POOL_TOKENS = 2048, 1 << 21


def pack(lengths: np.ndarray, free: np.ndarray, room: int, segments: int, loss: int, finish: bool) -> tuple[list[list[tuple[int, int, int]]], np.ndarray]:
    """Fill sequences from pieces of the given ``lengths``, whose first ``free`` tokens bear no loss.

    Returns the sequences, each a list of (piece, start, length), and how much of each
    piece was used from its front. Unless ``finish``, it stops when few pieces are left.
    """
    used = np.zeros(len(lengths), np.int64)
    limits = np.array([room, segments, loss], float)
    sequences = []
    left, bearing = lengths.copy(), np.minimum(lengths, np.maximum(0, lengths - free))

    def use(piece: int, tokens: int) -> None:
        used[piece] += tokens
        left[piece] -= tokens
        bearing[piece] = min(left[piece], max(0, lengths[piece] - max(free[piece], used[piece])))

    while True:
        if not left.any() or (not finish and (left > 0).sum() <= segments and left.sum() < 16 * room):
            return sequences, used
        spare, sequence = limits.copy(), []
        while spare[0] >= 1 and spare[1] >= 1:
            open_ = left > 0
            if not open_.any():
                break
            fits = open_ & (left <= spare[0]) & (bearing <= spare[2])
            if fits.any():
                match = (left * spare[0] / room**2) + spare[1] / segments**2 + bearing * spare[2] / loss**2
                piece = int(np.argmax(np.where(fits, match, -1)))
                take = int(left[piece])
            else:
                piece = int(np.argmax(left))
                take = int(min(left[piece], spare[0], max(0, free[piece] - used[piece]) + spare[2]))
                if take == 0:
                    break
            sequence.append((piece, int(used[piece]), take))
            spare -= [take, 1, max(0, used[piece] + take - max(free[piece], used[piece]))]
            use(piece, take)
        total = sum(n for _, _, n in sequence)
        extra = total - (room if total == room else 1 << (total.bit_length() - 1))
        while extra:  # back to the last power of two; what is cut off goes into later sequences
            piece, start, n = sequence.pop()
            back = min(n, extra)
            use(piece, -back)
            extra -= back
            if n > back:
                sequence.append((piece, start, n - back))
        sequences.append(sequence)


def pack_texts(docs: DataFrame, vocabulary: str, room: int = 2048, segments: int = 256, loss: int | None = None, prompt: str | None = None) -> DataFrame:
    """Tokenise all texts and pack them into sequences of at most ``room`` tokens.

    Takes ``doc_id`` and ``text``; with ``prompt``, the name of a text column, its tokens
    stand before those of the text and bear no loss. ``vocabulary`` is a ``tokenizers``
    file that every worker can read. A document is its ids and one END_OF_TEXT; it may be
    cut anywhere, and each id lies in exactly one piece. A sequence has at most
    ``segments`` pieces and ``loss`` loss-bearing tokens (default: ``room``).

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Null texts count as empty and make a
    piece of one id. Null ids stay null, and repeated rows are packed each.
    """
    configure_session(docs.sparkSession)
    loss = room if loss is None else loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_memory(f"encoder {vocabulary}", lambda: WordEncoder(vocabulary))
        sequence_id = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # doc_id, ids, tokens without loss, start within the document, tokens of the document

        def packed(finish: bool) -> pa.RecordBatch:
            nonlocal held, sequence_id
            sequences, used = pack(np.array([len(h[1]) for h in held]), np.array([h[2] for h in held]), room, segments, loss, finish)
            rows = []
            for sequence in sequences:
                offset = 0
                for piece, start, n in sequence:
                    doc_id, ids, _, before, total = held[piece]
                    rows.append((doc_id, before + start, n, ids[start : start + n].tobytes(), total, sequence_id, offset))
                    offset += n
                sequence_id += 1
            held = [(d, ids[u:].copy(), max(0, f - u), b + u, t) for (d, ids, f, b, t), u in zip(held, used.tolist()) if u < len(ids)]
            columns = list(zip(*rows)) or [()] * 7
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        end = np.array([END_OF_TEXT], np.uint32)
        waiting = 0
        for batch in text_slices(batches):
            ids, at = encoder(batch["text"])
            before, upto = encoder(pa.compute.fill_null(batch["prompt"], "").cast(pa.large_string())) if prompt else (ids[:0], np.zeros(len(at), np.int64))
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                whole = np.concatenate([before[upto[i] : upto[i + 1]], ids[at[i] : at[i + 1]], end]).astype("<u4")
                held.append((doc_id, whole, int(upto[i + 1] - upto[i]), 0, len(whole)))
                waiting += len(whole)
                if len(held) >= POOL_PIECES or waiting >= POOL_TOKENS:
                    yield packed(False)
                    waiting = sum(len(h[1]) for h in held)
        yield packed(True)

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text", *([F.col(prompt).alias("prompt")] if prompt else [])]
    return docs.select(*columns).mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
