"""Phrases whose words occur together more often than apart, per language.

Frequent words get numbers in order of their frequency. Neighbouring numbers
are counted as cells of a large table cut into square tiles: crowded tiles, where
frequent words meet, are counted by direct address and the others by sorting.
Frequent pairs are numbered in turn, and two pairs that overlap in a word form
a phrase of three words, and so on. A text is read once per phrase length.

A task holds the numbers of a bounded count of words and phrases only, the most
frequent ones. Phrases with a part beyond that bound are counted by their text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.ranks import numbered
from spendlens.llm.storage import store
from spendlens.session import ship_package

SIDE = 1024  # words along the side of a tile
CORNER = 8  # tiles along each side of the part of the table where tiles may be crowded
CROWDED = SIDE * SIDE // 16  # pairs from which a tile is counted by direct address
NUMBERED = 1 << 18  # numbered words that a task holds, some 30 MB
PHRASES_PER_WORD = 8  # numbered phrases of each length that it holds per word: two numbers each, so again some 30 MB
BYTES_AT_ONCE, PAIRS_AT_ONCE, TEXTS_AT_ONCE, ROWS_AT_ONCE = 1 << 20, 1 << 20, 1 << 18, 1 << 16
UNKNOWN, BREAK = -1, -2
COUNT_SCHEMA = "pair long, lang string, phrase string, f long"

# A-Z become a-z, tabs spaces and all marks that end a piece one mark.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 10)


def _words(batches) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words of many texts), a lone full stop wherever a piece of text ends."""
    held, size = defaultdict(list), Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if text.is_valid:
                data = text.as_buffer().to_pybytes()
                held[lang].append(data)
                size[lang] += len(data)
                if size[lang] >= BYTES_AT_ONCE:
                    yield lang, _split(held.pop(lang))
                    del size[lang]
    for lang, texts in held.items():
        yield lang, _split(texts)


def _split(texts: list[bytes]) -> list[bytes]:
    return b"\n".join([*texts, b""]).translate(_FOLD).replace(b".", b" . ").split(b" ")


def _rows(pairs: pa.Array, lang: str | None, phrases: pa.Array, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pairs, pa.repeat(pa.scalar(lang, pa.string()), len(pairs)), phrases, pa.array(counts, pa.int64())],
                                      names=["pair", "lang", "phrase", "f"])


def _text_rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """One row per language and text; empties ``counts``."""
    while counts:
        lang, found = counts.popitem()
        yield _rows(pa.nulls(len(found), pa.int64()), lang, pa.array(found, pa.binary()).cast(pa.string()), found.values())


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair of numbers, as ``left << 32 | right``, and its count."""
    keys, counts, sparse = [], [], np.ones(len(left), bool)
    tile = np.where((left < SIDE * CORNER) & (right < SIDE * CORNER), left // SIDE * CORNER + right // SIDE, CORNER * CORNER).astype(np.uint8)
    for t in np.flatnonzero(np.bincount(tile, minlength=CORNER * CORNER + 1)[:-1] >= CROWDED):
        inside = tile == t
        cells = np.bincount(left[inside] % SIDE * SIDE + right[inside] % SIDE, minlength=SIDE * SIDE)
        at = np.flatnonzero(cells)
        keys.append((t // CORNER * SIDE + at // SIDE) << 32 | (t % CORNER * SIDE + at % SIDE))
        counts.append(cells[at])
        sparse &= ~inside
    # Sorted in place, as the pairs are most of what a task holds.
    rest = left[sparse].astype(np.int64)
    rest <<= 32
    rest |= right[sparse]
    rest.sort()
    is_first = np.ones(len(rest), bool)
    np.not_equal(rest[1:], rest[:-1], out=is_first[1:])
    at = np.flatnonzero(is_first)
    return np.concatenate([*keys, rest[at]]), np.concatenate([*counts, np.diff(at, append=len(rest))])


def _pair_rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per distinct pair, in batches of bounded size; empties ``parts``."""
    left, right = map(np.concatenate, zip(*parts, strict=True))
    parts.clear()
    pairs, counts = count_pairs(left, right)
    del left, right
    for at in range(0, len(pairs), ROWS_AT_ONCE):
        some = pairs[at:at + ROWS_AT_ONCE]
        yield _rows(pa.array(some), None, pa.nulls(len(some), pa.string()), counts[at:at + ROWS_AT_ONCE])


@dataclass
class Numbers:
    """Numbers of the most frequent words per language, and of the pairs of numbers that form longer phrases."""

    words: dict[str, dict[bytes, int]]
    pairs: list[tuple[np.ndarray, np.ndarray]]  # per length from 2 on: sorted pairs and their numbers

    def of(self, lang: str, words: list[bytes]) -> np.ndarray:
        """Number of the longest known length of phrase that starts at each word."""
        known = self.words.get(lang, {})
        ids = np.fromiter(map(known.get, words, repeat(UNKNOWN)), np.int64, len(words))
        for keys, numbers in self.pairs:
            wanted = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] << 32 | ids[1:], UNKNOWN)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            ids = np.where(keys[at] == wanted, numbers[at], UNKNOWN) if len(keys) else np.full(len(wanted), UNKNOWN)
        return ids


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, f): occurrences of every word."""
    def count(batches):
        counts = defaultdict(Counter)
        for lang, words in _words(batches):
            counts[lang].update(words)
            if sum(map(len, counts.values())) > TEXTS_AT_ONCE:
                yield from _text_rows(counts)
        yield from _text_rows(counts)

    return (texts.mapInArrow(count, COUNT_SCHEMA).where("phrase not in ('', '.')")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def count_longer(texts: DataFrame, numbers: Numbers, length: int, whole: bool) -> DataFrame:
    """Occurrences of phrases of ``length`` words: by ``pair``, the numbers of their parts, or by (lang, phrase).

    ``whole`` says that every frequent part has a number; phrases without
    numbers are then rare and left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        held, size, unnumbered = [], 0, defaultdict(Counter)
        for lang, words in _words(batches):
            words = [w for w in words if w]
            ids = shared.value.of(lang, words)
            left, right = ids[:-1], ids[1:]
            both = (left >= 0) & (right >= 0)
            held.append((left[both].astype(np.int32), right[both].astype(np.int32)))
            size += int(both.sum())
            if size > PAIRS_AT_ONCE:
                yield from _pair_rows(held)
                size = 0
            if not whole:
                ends = np.concatenate([[0], np.cumsum([w == b"." for w in words])])
                unbroken = ends[length:] == ends[:-length]
                unnumbered[lang].update(b" ".join(words[i:i + length]) for i in np.flatnonzero(~both[:len(unbroken)] & unbroken))
                if sum(map(len, unnumbered.values())) > TEXTS_AT_ONCE:
                    yield from _text_rows(unnumbered)
        if held:
            yield from _pair_rows(held)
        yield from _text_rows(unnumbered)

    counted = texts.mapInArrow(count, COUNT_SCHEMA)
    if whole:  # grouping by one number is far cheaper
        return (counted.groupBy("pair").agg(F.sum("f").alias("f"))
                .select("pair", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("phrase"), "f"))
    return counted.groupBy("pair", "lang", "phrase").agg(F.sum("f").alias("f"))


def _numbered(frequent: DataFrame) -> DataFrame:
    return store(numbered(frequent, [F.col("f").desc(), F.col("lang"), F.col("phrase")], "id"), "phrase-numbers")


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int, longest: int, bound: int = NUMBERED) -> DataFrame:
    """(lang, phrase, length, f) of all phrases of up to ``longest`` words that occur at least ``least`` times."""
    known = _numbered(words.where(F.col("f") >= least))
    levels, numbers, whole = [known.withColumn("length", F.lit(1))], Numbers(defaultdict(dict), []), True
    for length in range(2, longest + 1):
        first = known.where(F.col("id") < (bound if length == 2 else bound * PHRASES_PER_WORD))
        if length == 2:
            for row in first.select("lang", "phrase", "id").toLocalIterator():
                numbers.words[row.lang][row.phrase.encode()] = row.id
        else:
            rows = first.where("pair is not null").select("pair", "id").toArrow()
            keys, ids = (rows.column(c).to_numpy().astype(np.int64) for c in ("pair", "id"))
            order = np.argsort(keys)
            numbers.pairs.append((keys[order], ids[order]))
        held = sum(map(len, numbers.words.values())) if length == 2 else len(numbers.pairs[-1][0])
        whole = whole and held == known.count()
        found = store(count_longer(texts, numbers, length, whole).where(F.col("f") >= least), "phrase-counts")
        # The text of a numbered phrase: that of its left part and the last word of its right part.
        left = known.select(F.col("id").alias("left"), F.col("lang").alias("of"), F.col("phrase").alias("begin"))
        right = known.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("end"))
        parts = found.withColumns({"left": F.shiftright("pair", 32), "right": F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))})
        known = _numbered(parts.join(left, "left", "left").join(right, "right", "left").select(
            F.coalesce("lang", "of").alias("lang"), F.coalesce("phrase", F.concat_ws(" ", "begin", "end")).alias("phrase"),
            "f", "pair"))
        levels.append(known.withColumn("length", F.lit(length)))
    return store(reduce(DataFrame.union, (level.select("lang", "phrase", "length", "f") for level in levels)), "phrases")


def _part(words: Column | str, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the cut that holds them together least: a, l, r and score."""
    cuts = (phrases.where("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "phrase", "length", "a", "k", _part("words", F.lit(1), F.col("k")).alias("first"),
                    _part("words", F.col("k") + 1, F.col("length") - F.col("k")).alias("rest")))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div cast(l + r as decimal(19,0))")
    return (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
            .groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score"))


def outside_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that occur inside one longer phrase in at least ``percent`` of a hundred cases."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("length") - n + 1), lambda at: _part("words", at, n))))
    longer = (phrases.where("length > 2").withColumn("words", F.split("phrase", " "))
              .select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    often = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * percent
    return phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(often, F.lit(False))).drop("longer")


def top_per_language(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language with their rank; every share of a language is cut to its own best first."""
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    return (phrases.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, percent: int = 80, top: int = 2000,
                 bound: int = NUMBERED) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language of ``docs`` (lang, text).

    lang (NULL: ``und``), rank, phrase, a (occurrences), l and r (occurrences
    of the two parts at the weakest cut), n (words of the language) and score,
    2,000,000 * a / (l + r) rounded down. Phrases occur at least ``least``
    times and never span a mark or line end. One that stands inside a longer
    one in at least ``percent`` of a hundred cases is left out. NULL and empty
    texts have no words; repeated rows count each time; an empty table gives no
    row. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = store(count_words(texts), "words")
    phrases = scored(frequent_phrases(texts, words, least, longest, bound))
    # One row per language.
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (top_per_language(outside_longer(store(phrases, "phrase-scores"), percent), top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
