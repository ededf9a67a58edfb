"""Whole-table jobs of the text operators: (spark, tables_dir) -> DataFrame.

``tokenizer_dir`` defaults to the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    contamination,
    language,
    licenses,
    near_duplicates,
    packing,
    phrases,
    repeats,
    resampling,
    sharding,
    token_files,
    tokens,
    warc,
)
from spendlens.session import new_workspace
from spendlens.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return tokens.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each document's place, length and checksum."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"),
                                          _tokenizer("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack(docs: DataFrame, tokenizer_dir: str | None = None, by: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens, each of one value of the column ``by`` if given."""
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), end_id=0, size=1024, by=by)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens and return every piece's place and checksum."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_dir)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read every record back through the index, and describe its payload."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 40 shards of nearly equal bytes through a stored slot map."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"),
                                      f"{new_workspace(spark, 'shards')}/slot-map", shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word shingle sets are at least 85 % alike; one of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language by a model that never saw a quarter of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language.fit_language_model(docs.where("not held_out"))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of every document that lie inside a ten-word window of a benchmark item, and list the items."""
    found = contamination.contaminated_documents(read_table(spark, tables_dir, "documents"),
                                                 read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 400-byte passage that occurs more than once over all documents and describe what is left."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def named_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licences that every document names, by phrases and by whole notices."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by how much their words resemble the benchmark's and draw a tenth of them."""
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
