"""Jobs over a folder of tables, one for each operator of this package, with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import (benchmark_passages, exact_top_k, near_duplicate_text, personal_data, ranked_search, sentencepiece_codec,
                          source_mixing, toxicity, trie_token_counts, warc_archives)
from callsift.llm import near_duplicate_vectors as vectors
from callsift.session import new_work_dir
from callsift.sources.tables import read_table


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return sentencepiece_codec.encode_column(docs, decoded="decoded").select("doc_id", "piece_ids", "decoded")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document by two-word shingles, and whether it is the group's first."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = near_duplicate_text.near_duplicates(docs, width=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and words of every document."""
    return trie_token_counts.count_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    return source_mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and offsets of the personal data in every document."""
    found = personal_data.with_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]), spans="found")
    counts = [personal_data.count_of("found", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, personal_data.base_digest("found").alias("base_sha256"),
                        personal_data.joined_spans(F.col("found")).alias("spans"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from two thirds of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.fit_on_labels(docs, labels), score="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC packages in the shared folder and read back from them."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    records = warc_archives.read_packages(warc_archives.write_packages(pages, new_work_dir(spark, "pages")), payloads=False)
    return records.select("page_id", F.col("length").alias("payload_bytes"), F.coalesce("payload_sha256", "digest").alias("payload_digest"),
                          "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    table = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return exact_top_k.exact_top_k(table, table.where(F.col("vec_id") % 50 == 0))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors within their label."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    docs, items = read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["item_id", "text"])
    return ranked_search.best_documents(docs, items)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages of benchmark items, and a digest of those items."""
    docs, items = read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["item_id", "text"])
    n_hit, names = benchmark_passages.passage_terms(), F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return benchmark_passages.find_passages(docs, items).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
