"""Formatting logged conversations for training, without their earlier snapshots.

Chat logs often hold a conversation again after each turn. A rolling hash over the turns
gives every prefix of a conversation a number, so a snapshot is a conversation whose last
number is an inner number of another one. An anti-join on these numbers leaves the
longest version of each conversation, and only those are rendered.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.session import configure_session, stored

# How one turn is written; {role} and {text} stand for its fields.
TURN = "<|{role}|>\n{text}\n"


def _prefixes(batches):
    """The rolling hash after each turn."""
    for batch in batches:
        chains = []
        for turns in batch["turns"].to_pylist():
            state, chain = b"", []
            for turn in turns:
                state = hashlib.blake2b(state + turn["said"], digest_size=16).digest()
                chain.append(state)
            chains.append(chain)
        yield pa.record_batch({
            "conv_id": batch["conv_id"], "n_turns": pa.array(map(len, chains), pa.int64()),
            "whole": pa.array([c[-1] for c in chains], pa.binary()), "inner": pa.array([c[:-1] for c in chains], pa.list_(pa.binary())),
        })


def format_conversations(turns: DataFrame, turn_format: str = TURN) -> DataFrame:
    """One text for each conversation that no longer one continues.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``n_turns``, ``n_copies`` (conversations with the very same turns, of
    which the smallest id stays) and ``text``, the turns in order. Repeated rows count
    once; different rows of one turn stand in order of role and text, rows without a turn
    number first. Null roles and texts are written as empty but differ from empty ones.
    Rows without a conv_id belong to no conversation and are left out.
    """
    configure_session(turns.sparkSession)
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    mark = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-"))
    said = F.unhex(F.concat(F.md5(mark("role")), F.md5(mark("text"))))
    ordered = F.sort_array(F.collect_list(F.struct("turn", said.alias("said")))).alias("turns")
    chains = stored(
        turns.groupBy("conv_id").agg(ordered).mapInArrow(_prefixes, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, whole binary, inner array<binary>"),
        "prefixes",
    )
    unique = chains.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.min("n_turns").alias("n_turns"), F.count(F.lit(1)).alias("n_copies"))
    continued = chains.select(F.explode("inner").alias("whole")).distinct()
    longest = unique.join(continued, "whole", "left_anti").drop("whole")

    before, after = turn_format.split("{role}")[0], turn_format.split("{role}")[1].split("{text}")
    line = lambda t: F.concat(F.lit(before), F.coalesce(t["role"], F.lit("")), F.lit(after[0]), F.coalesce(t["text"], F.lit("")), F.lit(after[1]))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), line), "").alias("text")
    rendered = turns.join(longest.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(text)
    return longest.join(rendered, "conv_id").select("conv_id", "n_turns", "n_copies", "text")
