"""Token ids of whole Arrow text columns, for vocabularies that drop white space.

Such a tokenizer never joins letters across a blank, so a text's ids are those of its
words in a row. Words repeat, so each distinct word is encoded once per worker process
and looked up from then on.
"""

from __future__ import annotations

import re
import sys
import types
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_WORDS = 800_000  # remembered by a process before it starts afresh
ENCODED_AT_ONCE = 20_000  # words; the tokenizer keeps much more than the ids until it is done
LETTERS = re.compile("[a-z]+").fullmatch


def worker_memory(name: str, make):
    """What ``make`` returned when this worker process first asked for ``name``; kept from task to task."""
    memory = vars(sys.modules.setdefault("_tenantlake_worker_memory", types.ModuleType("_tenantlake_worker_memory")))
    if name not in memory:
        memory[name] = make()
    return memory[name]


class WordEncoder:
    """Encodes columns of texts with a ``tokenizers`` vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.barrier, self.barrier_id = next((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.begin, self.size, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        # The fast call leaves out where in the text each id begins.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        # Lower-case letters alone are neither normalised nor split, so the vocabulary's model can take them as they are.
        order = [w for w in words if LETTERS(w)]
        parts = [[t.id for t in self.tokenizer.model.tokenize(w)] for w in order]
        sizes = list(map(len, parts))
        parts = [np.fromiter(chain.from_iterable(parts), np.uint32, sum(sizes))]
        if plain := [w for w in words if not LETTERS(w) and "<|" not in w]:
            ids = self._encode(self.barrier.join(plain) + self.barrier)
            parts.append(ids[ids != self.barrier_id])
            sizes.extend(np.diff(np.flatnonzero(ids == self.barrier_id), prepend=-1) - 1)
            order += plain
        for word in (w for w in words if "<|" in w):  # may hold special tokens itself
            parts.append(self._encode(word))
            sizes.append(len(parts[-1]))
            order.append(word)
        ends = np.cumsum(np.array(sizes, np.int64))
        self.place.update(zip(order, range(len(self.size), len(self.size) + len(order))))
        self.begin = np.concatenate([self.begin, len(self.pool) + ends - np.array(sizes, np.int64)])
        self.size = np.concatenate([self.size, np.array(sizes, np.int64)])
        self.pool = np.concatenate([self.pool, *parts])

    def __call__(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one more at the end)."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are spelt in lower case
            # Neither the case of A-Z nor a mark after a letter changes other ids, and fewer distinct words remain.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        known = coded.dictionary.to_pylist()
        if len(self.place) + len(known) > MOST_WORDS:
            self.forget()
        places = np.fromiter(map(self.place.get, known, repeat(-1)), np.int64, len(known))
        unknown = np.flatnonzero(places < 0)
        new = [known[i] for i in unknown.tolist()]
        for i in range(0, len(new), ENCODED_AT_ONCE):
            self._learn(new[i : i + ENCODED_AT_ONCE])
        places[unknown] = np.fromiter(map(self.place.__getitem__, new), np.int64, len(new))
        at = places[coded.indices.to_numpy()] if known else places
        size = self.size[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(self.begin[at] - ends[:-1], size) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]
