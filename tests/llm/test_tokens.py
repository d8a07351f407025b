"""Packing, token counts and conversation formatting against direct encoding and plain loops."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tenantlake.llm.conversations import format_conversations
from tenantlake.llm.packing import END_OF_TEXT, pack_texts
from tenantlake.llm.token_counts import SegmentTree, count_tokens, load_encoding, recount_edited

ODD = [None, "", "  \n ", "It's we'll 'stop' É e\u0301 ΣΑΣ. a<|endoftext|>b <|ENDOFTEXT|>", "x" * 5000, "日本語 テスト 123abc4.5", " lead", "trail ", "a  b\u00a0 c\n\n d"]


def texts(n, longest):
    rng = random.Random(n)
    return ODD + [" ".join(rng.choice(["the", "Thonre,", "anhe.", "x1", "\n", "don't", "é", "(and)"]) for _ in range(rng.randrange(longest))) for _ in range(n)]


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    given = texts(120, 3000)
    rows = [(i, t, "Say it:", 0) for i, t in enumerate(given)]
    df = spark.createDataFrame(rows, "doc_id long, text string, hint string, length int").repartition(2)
    encode = lambda t: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids
    for options in ({}, {"segments": 4, "loss": 700, "prompt": "hint", "room": 1000}):
        pieces = pack_texts(df, path, **options).collect()
        room, lead = options.get("room", 2048), encode("Say it:") if options else []
        for i, text in enumerate(given):
            mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
            ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
            assert ids == lead + encode(text) + [END_OF_TEXT] and {p.doc_tokens for p in mine} == {len(ids)}
            assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        for sequence in {p.sequence_id for p in pieces}:
            parts = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
            total = sum(p.length for p in parts)
            assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
            assert total == room or total < room and total & (total - 1) == 0
            assert len(parts) <= options.get("segments", 256)
            assert sum(max(0, p.start + p.length - max(p.start, len(lead))) for p in parts) <= options.get("loss", 2048)
    assert pack_texts(df.limit(0), path).count() == 0


def test_recount_equals_a_fresh_count(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, rng = load_encoding(path), random.Random(1)
    given, edits = texts(60, 2500), []
    for text in given:
        places = sorted(rng.sample(range(len(text or "") + 1), min(len(text or "") + 1, 2 * rng.randrange(4))))
        edits.append([(a, b, rng.choice(["", " ", "new", " words here ", "'s", "\n", "x" * 3000, "a b " * 900])) for a, b in zip(places[::2], places[1::2])])
    edits[3] = None
    edits[4] = [(2, None, "x"), (10**6, 10**7, " end")]
    counted = count_tokens(spark.createDataFrame(list(zip(range(len(given)), given, given)), "doc_id long, text string, n_tokens string"), path)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(given)}
    changes = spark.createDataFrame(list(enumerate(edits)), "doc_id long, edits array<struct<start long, stop long, insert string>>")
    for r in recount_edited(counted.join(changes, "doc_id"), path).collect():
        text = given[r.doc_id] or ""
        for start, stop, insert in sorted((e for e in edits[r.doc_id] or [] if None not in e), reverse=True):
            text = text[:start] + insert + text[stop:]
        assert r.text == text and r.n_tokens == len(encoding.encode_ordinary(text)), r.doc_id
    assert count_tokens(counted.limit(0), path).count() == 0


def test_one_small_edit_encodes_little(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = count_tokens(spark.createDataFrame([(1, "some words " * 20000)], "doc_id long, text string"), path)
    edits = F.array(F.struct(F.lit(100000).alias("start"), F.lit(100004).alias("stop"), F.lit("other").alias("insert")))
    assert recount_edited(counted.withColumn("edits", edits), path).first().n_encoded < 1200


def test_a_text_that_grows_by_appending_encodes_little_each_time():
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    count, text, rng = lambda x: len(encoding.encode_ordinary(x)), "", random.Random(3)
    tree = SegmentTree.build(text, count)
    for _ in range(600):
        added = " ".join(rng.choice(["some", "more", "words", "it's", "12"]) for _ in range(9)) + rng.choice([" ", "", "\n"])
        text, encoded = tree.replace(text, len(text), len(text), added, count)
        assert encoded < 2000
    assert len(text) > 15000 and tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_conversations(spark):
    # Made-up chat turns.
    whole = [("user", "Hi"), ("assistant", "Hello"), ("user", None), ("assistant", "")]
    logged = {1: whole[:1], 2: whole[:2], 3: whole, 4: whole[:3], 5: whole, 6: [("user", "Hi"), ("assistant", "No")], 7: [("user", "Other")], 8: [("user", "Hi"), ("assistant", "Hello"), ("user", "")]}
    rows = [(c, i, role, text, "x") for c, turns in logged.items() for i, (role, text) in enumerate(turns)]
    rows += rows[:4] + [(None, 0, "user", "lost", "x"), (9, None, None, None, "x")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in format_conversations(df).collect()}
    assert set(got) == {3, 6, 7, 8, 9}
    assert got[3] == (4, 2, "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\n\n<|assistant|>\n\n") and got[9] == (1, 1, "<||>\n\n")
    assert format_conversations(df.limit(0)).count() == 0
