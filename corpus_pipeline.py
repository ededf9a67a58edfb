"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on every document that
the stage before it kept; all but the last return the columns of ``documents``.
``run`` writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import jobs
from spendlens.llm.contamination import contaminated_documents
from spendlens.llm.language import fit_language_model, has_letters, identify_languages
from spendlens.llm.near_duplicates import near_duplicates
from spendlens.llm.repeats import remove_repeats
from spendlens.llm.storage import store
from spendlens.sources.tables import read_table

# Bytes: all but about one in a thousand runs of 51 words are longer than this.
PASSAGE, PASSAGE_ANCHOR = 150, 50


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and fill in missing language labels, by which documents are packed.

    Without any label to learn from, the language of every document is undetermined.
    """
    told = identify_languages(docs.where(has_letters(F.col("text"))), fit_language_model(docs))
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number of its own for every row, and the name of that column."""
    key = "row_number"
    while key in docs.columns:
        key += "_"
    return store(docs.withColumn(key, F.monotonically_increasing_id()), "pipeline-rows"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id; a NULL id comes last.

    Rows are told apart by a key of their own, as ids may be repeated or missing.
    """
    rows, key = _with_key(docs)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first).select(f"first.{key}")
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that occur more than once; a document that held nothing else goes."""
    cut = remove_repeats(docs, PASSAGE, PASSAGE_ANCHOR, as_text=True).withColumn("text", F.col("kept"))
    return (cut.where((F.size("spans") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, whatever their ids.

    Only the text decides, so a digest of it names the leaks. These are few and
    stored on their own, which spares another copy of all documents and their shuffle.
    """
    digest = F.unhex(F.sha2(docs["text"], 256))
    found = contaminated_documents(docs.select(digest.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = store(found.where("contaminated").select(F.col("doc_id").alias("leak")).distinct(), "benchmark-leaks")
    return docs.join(leaks, digest == leaks["leak"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens and one language, with the ids of every piece."""
    return jobs.pack(docs, by="lang")


STAGES = [
    ("identify languages", identify),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
