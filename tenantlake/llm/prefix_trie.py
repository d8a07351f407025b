"""The prefix tree of conversations: how much of their beginnings conversations share.

Conversations are cut into shards, ranges of their ids. A shard keeps vertical bitmaps: for
every turn said at a position, the set of its conversations that say it there. Walking down
from the root, the members of a node meet the bitmap of the next turn of one of them, which
gives a child and all its members at once. The shards' nodes carry a rolling hash of their
turns, by which they are merged.

Each node is represented by its smallest member. From the depth where a conversation is first
the smallest, it is so down to its end, so that sums over subtrees become sums over members:
a conversation saves the turns above that depth, and counts as a leaf or a child below it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.session import configure_session, stored

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000
ROOT = b"\0" * 16
NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, goes_on boolean, ends string"


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations with their ``turns`` in order, from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows without a turn number come first, and rows of one turn stand in order of role and text.
    Null roles and texts become empty. Repeated rows are turns of their own. Rows without a
    conv_id belong to no conversation and are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def _below(node: bytes, turn: bytes) -> bytes:
    """The node that a turn leads to."""
    return hashlib.blake2b(node + turn, digest_size=16).digest()


def _members(bits: int) -> Iterator[int]:
    flags = np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(flags, bitorder="little")).tolist()


def shard_nodes(ids: list[int], turns: list[list[bytes]]) -> Iterator[tuple]:
    """The nodes of a shard's conversations: smallest member, number of members, and the ids of those that end there."""
    said, ending = defaultdict(int), defaultdict(int)
    for i, own in enumerate(turns):
        ending[len(own)] |= 1 << i
        for depth, turn in enumerate(own):
            said[depth, turn] |= 1 << i
    waiting = [(ROOT, None, 0, (1 << len(ids)) - 1)]
    while waiting:
        node, parent, depth, members = waiting.pop()
        here = members & ending[depth]
        rest = members & ~here
        lowest = (members & -members).bit_length() - 1
        yield node, parent, depth, ids[lowest], members.bit_count(), rest > 0, ",".join(str(ids[i]) for i in _members(here)) or None
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & said[depth, turn]
            waiting.append((_below(node, turn), node, depth + 1, child))
            rest &= ~child


def _nodes(batches):
    """Nodes of all shards of a task, whose conversations come in order of id."""
    def emit(ids, turns):
        columns = list(zip(*shard_nodes(ids, turns)))
        kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
        names = ["node", "parent", "depth", "conv_id", "n_convs", "goes_on", "ends"]
        return pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

    ids, turns, size = [], [], 0
    for batch in batches:
        for conv_id, own in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist()):
            if ids and (len(ids) >= SHARD_CONVERSATIONS or size + len(own) > SHARD_TURNS):
                yield emit(ids, turns)
                ids, turns, size = [], [], 0
            ids.append(conv_id)
            turns.append(own)
            size += len(own)
    if ids:
        yield emit(ids, turns)


def _shares(batches):
    """What a conversation adds to the nodes on its path that it shares with others."""
    for batch in batches:
        nodes, children, leaves, saved = [], [], [], []
        for row in batch.to_pylist():
            above = np.cumsum([0, 0, *row["lengths"]][: row["fresh"] + 1]).tolist()  # characters up to each depth that others hold first
            node = ROOT
            for depth in range(row["shared"] + 1):
                if depth:
                    node = _below(node, row["said"][depth - 1])
                nodes.append(node)
                children.append(int(row["fresh"] <= depth + 1 <= len(row["said"])))
                leaves.append(int(row["leaf"]))
                saved.append(above[-1] - above[max(depth, 1)] if depth < row["fresh"] else 0)
        yield pa.record_batch({"node": pa.array(nodes, pa.binary()), "children": pa.array(children, pa.int64()), "leaves": pa.array(leaves, pa.int64()), "saved": pa.array(saved, pa.int64())})


def _digests(batches):
    """SHA-256 of each node's ids, whose parts come in order; only the running digest is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key == node:
                digest.update(b"," + ends.encode())
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ends.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of a conversation, with what hangs below it.

    Takes ``conv_id`` (a number) and ``turns``, an array of structs with ``role`` and ``text``
    as :func:`gather_turns` makes it; other columns are ignored. A node is a distinct sequence
    of turns with which a conversation starts, from the empty one that all share. Returns
    per node ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id`` (null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in
    its subtree, itself included), ``saved_tokens`` (characters of its last turn and of those
    below it that need not be stored or computed again for further members) and ``ends_sha256``
    (SHA-256 of the comma-joined ids, in ascending order, of the members that end there).

    Null or empty turns make a conversation that ends at the root. Null roles and texts count
    as empty. Of rows that share a conv_id one counts, the first in order of turns; rows
    without a conv_id are left out. An empty table has no nodes.
    """
    configure_session(conversations.sparkSession)
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turn = lambda t: F.struct(F.unhex(F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))).alias("said"), F.length(text(t)).alias("length"))
    said = F.min(F.coalesce(F.transform("turns", turn), F.array().cast("array<struct<said:binary,length:int>>"))).alias("_t")
    chains = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said)
    chains = stored(chains.select("conv_id", F.col("_t.said").alias("said"), F.col("_t.length").alias("lengths")), "turns")

    ordered = chains.select("conv_id", "said").repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    parts = stored(ordered.mapInArrow(_nodes, NODE), "shard-nodes")
    nodes = stored(
        parts.groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"), F.max("goes_on").alias("goes_on"),
        ),
        "nodes",
    )
    ends = parts.where("ends is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = ends.select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string")

    # Where each conversation is first the smallest member, and how far down it has company.
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("fresh"), F.max(F.when(F.col("n_convs") > 1, F.col("depth"))).alias("shared"), F.max(~F.col("goes_on")).alias("leaf")
    )
    fresh = F.coalesce("fresh", F.size("said") + F.lit(1))
    paths = chains.join(own, "conv_id", "left").select(
        "said", "lengths", fresh.alias("fresh"), F.greatest(fresh - 1, "shared").alias("shared"), F.coalesce("leaf", F.lit(False)).alias("leaf")
    )
    sums = paths.where("shared >= 0").mapInArrow(_shares, "node binary, children long, leaves long, saved long")
    sums = sums.groupBy("node").agg(F.sum("children").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    alone = lambda shared, single: F.when(F.col("n_convs") > 1, F.col(shared)).otherwise(single).cast("long")
    return nodes.join(sums, "node", "left").join(ends, "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", alone("children", F.col("goes_on").cast("long")).alias("n_children"),
        alone("leaves", F.lit(1)).alias("n_leaves"), alone("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
