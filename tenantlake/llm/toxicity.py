"""Scoring texts for toxicity with a classifier that is indifferent to identity terms.

A logistic model over the presence of words and word beginnings learns from labelled
documents. Each labelled sentence that names a group of people is also taken with the
group swapped for others and for a neutral word; the squared change of the score is
added to the loss. So a mere mention of a group can't carry a score, however often
such mentions stand in toxic texts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.words import WordHasher, text_slices
from tenantlake.session import configure_session

# Names of groups of people by language; the first of each row is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "jews", "christians", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians", "latinos"),
    ("person", "woman", "man", "muslim", "jew", "christian", "immigrant", "refugee", "gay", "lesbian", "trans", "disabled", "foreigner"),
    ("leute", "frauen", "männer", "muslime", "juden", "christen", "einwanderer", "schwule", "ausländer"),
    ("gens", "femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés", "homosexuels", "étrangers"),
    ("gente", "mujeres", "hombres", "musulmanes", "judíos", "cristianos", "inmigrantes", "homosexuales", "extranjeros"),
)
SAMPLE = 6000  # labelled documents that the model is fitted on at most, drawn by a hash of their id
FEATURES = 600
BEGINNING = 6  # bytes
SWAP_WEIGHT = 5.0
SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]


def features(hasher: WordHasher, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """31-bit numbers of the words and word beginnings of each text, and the text they belong to."""
    raw, starts, ends, first = hasher.bounds(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = hasher.words(raw, starts, ends) >> np.uint64(33)
    begin = hasher.words(raw, starts, np.minimum(ends, starts + BEGINNING)) >> np.uint64(34)
    return np.concatenate([whole, begin]).astype(np.int64), np.concatenate([row, row])


def swapped_sentences(text: str, groups: dict[str, tuple[str, ...]], names: re.Pattern) -> list[tuple[str, str]]:
    """Each sentence that names a group of people, with the name swapped for the neutral word and for the next group."""
    out = []
    for sentence in re.split(r"(?<=[.!?\n])\s+", text) if names.search(text) else ():
        if names.search(sentence):
            following = lambda m: groups[m[0].lower()][(groups[m[0].lower()].index(m[0].lower()) + 1) % len(groups[m[0].lower()])]
            out += [(sentence, names.sub(lambda m: groups[m[0].lower()][0], sentence)), (sentence, names.sub(following, sentence))]
    return [(a, b) for a, b in out if a.lower() != b.lower()]


def _examples(terms: tuple[tuple[str, ...], ...]):
    """Rows (toxic, features, null) for documents and (null, features, features after the swap) for sentences."""

    def run(batches):
        hasher = WordHasher(fold_case=True, separators=SEPARATORS)
        groups = {t: row for row in terms for t in row}
        names = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(groups, key=len, reverse=True))) + r")\b", re.IGNORECASE)

        def sets(texts):
            number, row = features(hasher, pa.array(texts, pa.large_string()))
            order = np.argsort(row, kind="stable")
            return [np.unique(x).astype(np.int32) for x in np.split(number[order], np.cumsum(np.bincount(row, minlength=len(texts)))[:-1])] if texts else []

        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            pairs = [p for t in texts for p in swapped_sentences(t, groups, names)]
            plain = sets(texts) + sets([a for a, _ in pairs])
            yield pa.record_batch({
                "toxic": pa.array(batch["toxic"].to_pylist() + [None] * len(pairs), pa.int32()),
                "features": pa.array(plain, pa.list_(pa.int32())),
                "swapped": pa.array([None] * len(texts) + sets([b for _, b in pairs]), pa.list_(pa.int32())),
            })

    return run


def fit(examples: list[tuple[int, np.ndarray]], swaps: list[tuple[np.ndarray, np.ndarray]], size: int = FEATURES, ridge: float = 0.1) -> tuple[np.ndarray, np.ndarray, float]:
    """Chosen features in order, their weights, and the bias."""
    label = np.array([y for y, _ in examples], float)
    number = np.concatenate([np.zeros(0, np.int64), *(f for _, f in examples)])
    row = np.repeat(np.arange(len(examples)), [len(f) for _, f in examples])
    if not 0 < label.sum() < len(label):  # one class only: every text gets the share of that class
        return np.zeros(0, np.int64), np.zeros(0), 10.0 * (2 * label.mean() - 1) if len(label) else 0.0
    known, at, seen = np.unique(number, return_inverse=True, return_counts=True)
    hits = np.bincount(at, weights=label[row])
    share = label.mean()
    strength = np.where(seen >= 3, (hits - seen * share) ** 2 / (seen * share * (1 - share) + 1), 0)
    chosen = np.sort(known[np.argsort(-strength, kind="stable")[:size]])

    def dense(sets):
        x = np.zeros((len(sets), len(chosen) + 1))
        x[:, -1] = 1
        for i, s in enumerate(sets):
            x[i, :-1] = np.isin(chosen, s)
        return x

    x = dense([f for _, f in examples])
    change = dense([a for a, _ in swaps]) - dense([b for _, b in swaps])
    penalty = 2 * SWAP_WEIGHT * len(x) / max(1, len(swaps)) * (change.T @ change) + np.diag([ridge] * len(chosen) + [1e-6])
    worth = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))  # both classes weigh the same
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (worth * p * (1 - p))) @ x + penalty, x.T @ (worth * (label - p)) - penalty @ w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-3:
            break
    return chosen, w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, float]:
    """A model from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic`` 0 or 1).

    At most ``sample`` labelled documents are used, drawn by a hash of the id. Labels that
    are null or name no document are left out; of repeated labels the highest counts.
    """
    configure_session(docs.sparkSession)
    drawn = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").select("toxic", "text")
    found = rows.mapInArrow(_examples(terms), "toxic int, features array<int>, swapped array<int>").toArrow()
    sets = [found[c].combine_chunks() for c in ("toxic", "features", "swapped")]
    rows = [(t.as_py(), *(s.values.to_numpy() if s.is_valid else None for s in (a, b))) for t, a, b in zip(*sets)]
    return fit([(t, a) for t, a, b in rows if b is None], [(a, b) for _, a, b in rows if b is not None])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every whole text; null texts count as empty."""
    configure_session(docs.sparkSession)
    chosen, weights, bias = model

    def run(batches):
        hasher = WordHasher(fold_case=True, separators=SEPARATORS)
        maybe = np.zeros(1 << 16, bool)
        maybe[chosen & 0xFFFF] = True
        for batch in text_slices(batches):
            number, row = features(hasher, batch["text"])
            hit = maybe[number & 0xFFFF]
            number, row = number[hit], row[hit]
            at = np.minimum(np.searchsorted(chosen, number), max(0, len(chosen) - 1))
            hit = chosen[at] == number if len(chosen) else np.zeros(0, bool)
            cell = np.unique(row[hit] * max(1, len(chosen)) + at[hit])  # a feature counts once in a text
            total = np.full(batch.num_rows, bias) + np.bincount(cell // max(1, len(chosen)), weights=weights[cell % max(1, len(chosen))], minlength=batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
