"""From raw documents to token ids: five stages, each written as Parquet and read by the next.

Toxic documents go, one document of each near-duplicate group stays, personal
data is replaced by its kind, sources are mixed to their target weights, and
texts become vocabulary pieces. Every stage takes (spark, docs, folder), where
``folder`` holds the tables, and all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import near_duplicate_text, personal_data, sentencepiece_codec, source_mixing, toxicity
from callsift.llm.components import stored
from callsift.session import new_work_dir
from callsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = toxicity.fit_on_labels(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return toxicity.with_toxicity(docs, model, score="_toxicity").where(F.col("_toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return near_duplicate_text.near_duplicates(docs).where("kept").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their personal data replaced by its kind; ``n_chars`` follows the new text."""
    clean = personal_data.with_personal_data(docs, spans="_found", redacted="text")
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return source_mixing.take_mixed(source_mixing.mix_sources(docs)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the vocabulary pieces of their text."""
    return sentencepiece_codec.encode_column(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_by_source),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), work, name)
    return docs
