"""Benchmark passages inside documents, found by a prefix-filtered join in SQL expressions.

A window is a run of ten words of a benchmark item. It occurs in a document
only if each of its three-word shingles does, so joining its rarest shingle is
enough; the shingle's position bounds where the window can lie, and the words
there are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import store

WINDOW, SHINGLE = 10, 3
# Words are runs of a-z, 0-9 and characters beyond ASCII.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BROADCAST_KEYS = 1_000_000  # 8 bytes each


def words(text: Column) -> Column:
    """Words of a text, in the text's own case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def ascii_lower(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.translate(w, UPPER, LOWER))


def shingle_keys(tokens: str, width: int) -> Column:
    """Hash of the ``width`` words from each word of column ``tokens`` on; none where fewer follow."""
    def key(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get(tokens, i + k) for k in range(1, width)])

    return F.slice(F.transform(tokens, key), F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(0)))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``words``, ``items`` (ids as strings) and ``width``, the words of its shingles."""
    of = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                      ascii_lower(words(F.col("text"))).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1)))
    return (of.select("item", "all", F.explode(starts).alias("start"))
            .select("item", F.slice("all", F.col("start"), F.lit(WINDOW)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .withColumn("width", F.least(F.size("words"), F.lit(SHINGLE))))


def _known_shingles(tokens: DataFrame, offsets: DataFrame, width: int) -> DataFrame:
    """Where documents have a shingle of the windows, with the words around it; and one row per document without key."""
    keys = offsets.where(F.col("width") == width).select(F.col("key").alias("known")).distinct()
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    nothing = F.array(F.lit(None).cast("long"))
    begin = F.greatest(F.col("at") - (WINDOW - 1), F.lit(0))
    return (tokens.select("doc_id", "row", "words", F.posexplode(F.concat(shingle_keys("lowered", width), nothing))
                          .alias("at", "key"))
            .join(keys, F.col("key") == F.col("known"), "left").where("known is not null or key is null")
            .select("doc_id", "row", F.size("words").alias("n_words"), "at", "key", begin.alias("begin"),
                    F.when(F.col("key").isNotNull(), F.slice("words", begin + 1, F.lit(2 * WINDOW))).alias("near")))


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what it shares with the benchmark ``items`` (item_id, text).

    n_words, n_hit (words inside an occurring window), items (sorted ids with
    an occurring window) and contaminated. An item of fewer than ten words is
    one window, with shorter shingles if it has fewer than three. NULL and wordless texts share nothing; so does a NULL or
    wordless item. Repeated rows and NULL ids are judged like any other row.
    """
    windows = store(benchmark_windows(items), "benchmark-windows")
    lowered = windows.withColumn("lowered", F.transform("words", lambda w: F.lower(w)))
    widths = sorted({SHINGLE, *(r.width for r in windows.select("width").distinct().collect())}, reverse=True)
    by_width = [lowered.where(F.col("width") == n).select("words", "items", "width", F.posexplode(shingle_keys("lowered", n))
                                                          .alias("offset", "key")) for n in widths]
    offsets = store(reduce(DataFrame.union, by_width), "benchmark-offsets")

    # Keys ignore case beyond ASCII too: equal words have equal keys, and the words themselves are compared later.
    tokens = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
              .select("doc_id", "row", words(F.col("text")).alias("words"))
              .withColumn("lowered", F.transform("words", lambda w: F.lower(w))))
    passes = [_known_shingles(tokens, offsets, n) for n in widths]
    found = store(reduce(DataFrame.union, [passes[0], *(p.where("key is not null") for p in passes[1:])]),
                  "benchmark-shingles")

    # The rarest shingle of each window over all documents.
    counts = found.where("key is not null").groupBy("key").agg(F.count("*").alias("n"))
    rarest = store(offsets.join(counts, "key", "left").groupBy("words", "items")
                   .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "key")).alias("rare"))
                   .where("rare.n > 0").select("words", "items", "rare.offset", "rare.key"), "benchmark-prefixes")
    start, size = F.col("at") - F.col("offset"), F.size("words")
    occurring = (found.where("key is not null").join(rarest, "key")
                 .where((start >= 0) & (start + size <= F.col("n_words")))
                 .where(ascii_lower(F.slice("near", start - F.col("begin") + 1, size)) == F.col("words"))
                 .select("row", start.alias("start"), (start + size).alias("end"), "items"))
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (occurring.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
            .groupBy("row").agg(
                F.sum(F.greatest(F.col("end") - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (found.where("key is null").select("doc_id", "row", F.col("n_words").cast("long").alias("n_words"))
            .join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
