"""Finding benchmark questions in documents, also re-parameterised ones.

Texts become templates: numbers with their units, and names (capitalised words within a
sentence, several in a row as one) turn into typed placeholders, the rest into lower
case. A sentence's first word may be a name or not, so windows that hold one count in
both readings. Scripts written without blanks count by character. Windows of five
template words are joined by hash. A question counts as leaked where a document holds
most of its windows, and where the slots are filled consistently: each name or word of
the question must have turned into one and the same throughout the match. Numbers are
free, as equal ones may stand for different things.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.session import configure_session, stored

WINDOW = 5
FIRST = "\ue000"  # a private character, which texts do not use
JOINED = "\ue001"  # another one, between the words of a name
INNER = rf"\\p{{L}}\\p{{M}}\\p{{N}}#@~{FIRST}"  # letters, digits and marks of the template, as written in SQL
SOLO = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"  # Thai, Lao, Burmese, Khmer, Japanese and Chinese
NAME_START = r"\p{Lu}(?<![\p{L}\p{N}]\p{Lu}|[\p{L}\p{N}]['’-]\p{Lu})\p{L}+"
UNITS = "km|cm|mm|m|miles?|kg|g|mg|tons?|l|ml|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|eur|usd|dollars?|euros?|cents?|percent|°c|°f|mph|kmh|kwh|w|kw"


def _words(text: str) -> str:
    """The words without punctuation at their edges; what is punctuation only stays as it is."""
    edge = f"[{INNER}&&[^{SOLO}]]"
    # Most words are plain letters up to a blank; read first, they never meet the costly character classes.
    plain = rf'{FIRST}?[a-zß-öø-ÿ0-9#@~]++(?=[.,;:!?)"]*+(?!\\S))'
    return rf"regexp_extract_all({text}, '{plain}|{edge}(?:[^\\s{SOLO}]*{edge})?|[{SOLO}]|(?<!\\S)[^\\s{INNER}]++(?!\\S)', 0)"


def _template(text: str) -> F.Column:
    """The text with typed placeholders, and FIRST before capitalised words that may only begin a sentence."""
    # The possessive ++ reads a row of names in a loop; a plain + would recurse for each and overflow the stack on long rows.
    names = F.regexp_replace(text, rf"{NAME_START}(?: \p{{Lu}}\p{{L}}+)++|\p{{Lu}}(?<=[\p{{L}}\p{{N}},;] \p{{Lu}})\p{{L}}+", "@")
    firsts = F.regexp_replace(names, NAME_START, f"{FIRST}$0")
    numbers = F.regexp_replace(F.lower(firsts), r"[0-9](?:[0-9.,:/-]*[0-9])?", "#")
    return F.regexp_replace(numbers, rf"# ?(?:{UNITS})(?![\p{{L}}\p{{N}}])", "#~")


def _filled(text: str) -> F.Column:
    """The text in lower case, with as many words as its template: names and numbers with units are one word."""
    names = F.regexp_replace(text, rf"({NAME_START}) (?=\p{{Lu}}\p{{L}})", f"$1{JOINED}")
    return F.regexp_replace(F.lower(names), rf"(?<=[0-9]) (?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", "")


def _readings(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the template words, with a sentence's first word as a plain word (``plain``) and as a name (``named``)."""
    read = lambda word: F.expr(f"transform(w, x -> if(contains(x, '{FIRST}'), {word}, x))")
    words = texts.select(key, _template("text").alias("t")).select(key, F.expr(_words("t")).alias("w"))
    return words.select(key, read(f"replace(x, '{FIRST}', '')").alias("plain"), read(f"regexp_replace(x, '{FIRST}\\\\p{{L}}+', '@')").alias("named"))


def _windows(readings: DataFrame, key: str) -> DataFrame:
    """``key``, position ``at``, ``reading`` (1 for named, where it differs) and hash ``window`` of every run of WINDOW template words."""
    hashed = lambda words: f"xxhash64({', '.join(f'{words}[i + {k}]' for k in range(WINDOW))})"
    every = f"if(size(plain) >= {WINDOW}, transform(sequence(0, size(plain) - {WINDOW}), i -> array({hashed('plain')}, {hashed('named')})), null)"
    # The outer forms keep Spark from filtering by the arrays' size first, which would build every array twice; a null window meets nothing.
    both = readings.select(key, F.posexplode_outer(F.expr(every)).alias("at", "both"))
    return both.select(key, "at", F.posexplode_outer(F.expr("if(both[0] = both[1], array(both[0]), both)")).alias("reading", "window"))


def _as_written(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the lower-case words without placeholders, as both readings."""
    return texts.select(key, F.expr(_words("lower(text)")).alias("plain")).withColumn("named", F.col("plain"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``n_windows`` (of the
    item) and ``n_found`` (of them in the document, with consistent slots), where
    n_found is at least ``percent`` of n_windows. Items of fewer than five words, or of
    placeholders only, are no evidence and never match; items whose template is shorter
    than that, but not their text, match as written. Null texts and rows with a null
    id match nothing. Repeated rows, of either table, count once.
    """
    configure_session(docs.sparkSession)
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    templates = _readings(items, "item_id")
    letters = F.expr(f"exists(slice(if(reading = 0, plain, named), at + 1, {WINDOW}), x -> rlike(x, '\\\\p{{L}}'))")
    wanted = _windows(templates, "item_id").join(templates, "item_id").where(letters)
    wanted = stored(wanted.select("item_id", F.col("at").alias("item_at"), "window"), "questions")
    brief = items.join(templates.where(F.size("plain") < WINDOW), "item_id", "left_semi")
    verbatim = stored(_windows(_as_written(brief, "item_id"), "item_id").where("window is not null").select("item_id", F.col("at").alias("item_at"), "window"), "short-questions")
    size = wanted.union(verbatim).groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows"))

    hits = _windows(_readings(docs, "doc_id"), "doc_id").join(wanted, "window")
    # One row for each alignment of an item within a document; an item has few windows, so the sets are small.
    matches = stored(hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("found")), "matches")
    said = docs.join(matches.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _filled("text").alias("t")).select("doc_id", F.expr(_words("t")).alias("said"))
    asked = items.select("item_id", _filled("text").alias("t")).select("item_id", F.expr(_words("t")).alias("asked"))
    places = f"array_distinct(flatten(transform(found, i -> sequence(i, i + {WINDOW - 1}))))"
    fixed = f"filter({places}, i -> not rlike(get(asked, i), '^[0-9]'))"
    # Names of equally many words are compared word by word, others as a whole.
    filled = f"transform({fixed}, i -> struct(split(get(asked, i), '{JOINED}') AS a, split(get(said, i + shift), '{JOINED}') AS b))"
    pairs = "if(size(s.a) = size(s.b), zip_with(s.a, s.b, (a, b) -> struct(a, b)), array(struct(concat_ws(' ', s.a) AS a, concat_ws(' ', s.b) AS b)))"
    slots = f"array_distinct(flatten(transform({filled}, s -> {pairs})))"
    consistent = F.expr("size(slots) = size(array_distinct(transform(slots, s -> s.a)))")
    sound = matches.join(said, "doc_id").join(asked, "item_id").withColumn("slots", F.expr(slots)).where(consistent)
    found = sound.select("doc_id", "item_id", F.explode("found").alias("at"))
    if not verbatim.isEmpty():
        copies = _windows(_as_written(docs, "doc_id"), "doc_id").join(verbatim, "window")
        found = found.union(copies.select("doc_id", "item_id", "item_at"))
    share = found.groupBy("doc_id", "item_id").agg(F.count_distinct("at").alias("n_found"))
    return share.join(size, "item_id").where(F.col("n_found") * 100 >= F.col("n_windows") * percent).select("doc_id", "item_id", "n_windows", "n_found")


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return docs.join(find_leaks(docs, benchmark, percent).select("doc_id").distinct(), "doc_id", "left_anti")
