"""Keeping token counts up to date while texts are edited.

Each document keeps a segment tree: its leaves are stretches of text that begin where
the tokeniser always begins a new pre-token, its inner nodes sum characters and tokens.
An edit finds its leaves by descending the character sums, re-encodes only those leaves
and the characters that decide whether their borders still hold, and updates the sums
above them. Leaves that outgrow their size split. The count of the whole text is the root.
"""

from __future__ import annotations

import base64

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.tokens import worker_memory
from tenantlake.llm.words import text_slices
from tenantlake.session import configure_session

LEAF_CHARS = 512
# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str):
    """A ``tiktoken`` encoding from a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut(text: str) -> list[str]:
    """``text`` in stretches of about LEAF_CHARS, cut before single blanks between other characters.

    No pre-token reaches across such a place, whatever stands further away.
    """
    out, start = [], 0
    while len(text) - start > LEAF_CHARS:
        at = text.find(" ", start + LEAF_CHARS)
        while at > 0 and (at + 1 >= len(text) or text[at - 1].isspace() or text[at + 1].isspace()):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        out.append(text[start:at])
        start = at
    return [*out, text[start:]]


class SegmentTree:
    """Sums over the leaves of one document; node 1 is the root, nodes 2i and 2i + 1 are below node i."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.width = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, count) -> SegmentTree:
        return cls.over([(len(x), count(x)) for x in cut(text)])

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> SegmentTree:
        """The tree over leaves of so many characters and tokens."""
        width = 1 << (len(leaves) - 1).bit_length()
        leaves = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        tree = cls([chars for chars, _ in leaves], [tokens for _, tokens in leaves])
        for node in range(width - 1, 0, -1):
            tree.sum(node)
        return tree

    def sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, text: str, start: int, stop: int, insert: str, count) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were encoded again."""
        # A border depends on one character before it and two from it on, so these must lie outside the edit.
        first, begin = self.find(max(0, start - 2))
        last, end = self.find(min(max(0, len(text) - 1), stop + 2))
        end += self.chars[last]
        fresh = text[begin:start] + insert + text[stop:end]
        pieces = [(len(x), count(x)) for x in cut(fresh)]
        if len(pieces) > last - first + 1:  # leaves split, and the sums over all leaves are added up again
            leaves = list(zip(self.chars, self.tokens))
            tree = self.over([x for x in leaves[self.width : first] + pieces + leaves[last + 1 :] if x[0]])
            self.chars, self.tokens, self.width = tree.chars, tree.tokens, tree.width
            return text[:begin] + fresh + text[end:], len(fresh)
        for leaf in range(first, last + 1):
            self.chars[leaf], self.tokens[leaf] = pieces[leaf - first] if leaf - first < len(pieces) else (0, 0)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self.sum(node)
            low, high = low // 2, high // 2
        return text[:begin] + fresh + text[end:], len(fresh)


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``text``, ``n_tokens`` and the tree (``chars``, ``tokens``) of every whole text.

    ``ranks`` is a ``tiktoken`` rank file that every worker can read. Null texts count as empty.
    """
    configure_session(docs.sparkSession)

    def run(batches):
        encoding = worker_memory(f"ranks {ranks}", lambda: load_encoding(ranks))
        for batch in text_slices(batches):
            trees = [SegmentTree.build(t, lambda x: len(encoding.encode_ordinary(x))) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text": batch["text"].cast(pa.string()), "n_tokens": pa.array([t.tokens[1] for t in trees], pa.int64()),
                "chars": pa.array([t.chars for t in trees], pa.list_(pa.int32())), "tokens": pa.array([t.tokens for t in trees], pa.list_(pa.int32())),
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, text string, n_tokens long, chars array<int>, tokens array<int>")


def recount_edited(counted: DataFrame, ranks: str) -> DataFrame:
    """The result of ``count_tokens`` after ``edits``, encoding only what the edits touch.

    ``counted`` has the columns that ``count_tokens`` returns and ``edits``, an array of
    (start, stop, insert): characters from ``start`` up to ``stop`` of the old text give way
    to ``insert``. Edits must not overlap; null edits and null fields change nothing, and
    places beyond the text mean its end. Returns the same columns for the new text, and
    ``n_encoded``, the number of characters encoded again.
    """

    def run(batches):
        encoding = worker_memory(f"ranks {ranks}", lambda: load_encoding(ranks))
        count = lambda x: len(encoding.encode_ordinary(x))
        for batch in text_slices(batches):
            out = []
            for text, chars, tokens, edits in zip(*(batch[c].to_pylist() for c in ("text", "chars", "tokens", "edits"))):
                tree, encoded = SegmentTree(chars, tokens), 0
                edits = [(e["start"], e["stop"], e["insert"]) for e in edits or () if e and None not in e.values()]
                for start, stop, insert in sorted(edits, reverse=True):  # from the end, so that places before stay right
                    start = min(max(0, start), len(text))
                    text, n = tree.replace(text, start, min(max(start, stop), len(text)), insert, count)
                    encoded += n
                out.append((text, tree.tokens[1], tree.chars, tree.tokens, encoded))
            text, total, chars, tokens, encoded = zip(*out)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text": pa.array(text, pa.string()), "n_tokens": pa.array(total, pa.int64()),
                "chars": pa.array(chars, pa.list_(pa.int32())), "tokens": pa.array(tokens, pa.list_(pa.int32())), "n_encoded": pa.array(encoded, pa.int64()),
            })

    columns = counted.select("doc_id", "text", "chars", "tokens", "edits")
    return columns.mapInArrow(run, "doc_id long, text string, n_tokens long, chars array<int>, tokens array<int>, n_encoded long")
