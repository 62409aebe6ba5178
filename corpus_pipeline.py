"""From raw documents to training sequences, stage by stage.

Each stage takes (session, documents, folder of the corpus tables) and returns
a DataFrame, which is written to shared storage and read again as the next
stage's documents. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.llm import decontamination, language_id, packing, pseudonyms, similarity_join
from tripmart.llm.jobs import pseudonym_key, table, tokenizer_path
from tripmart.llm.staging import discard, stage


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents without text or without a letter, and names the language of those that have no label.

    The languages are learned from the labelled documents. If there are none,
    no language can be told: the same documents stay, without a label.
    """
    model = language_id.train_language_model(documents, "text", "lang", "doc_id")
    if not model.languages:
        return documents.where(language_id.has_letter(F.col("text")))
    found = documents.withColumn("_found", language_id.language_of(model, F.col("text")))
    known = found.where(F.col("_found.lang") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of similar ones; documents like no other all stay.

    Rows are numbered and stored first, so that repeated and missing document
    numbers can't be mistaken for one another.
    """
    numbered = stage(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = similarity_join.similar_documents(numbered, "_row", "text")
    others = found.where("doc_id <> class_id").select(F.col("doc_id").alias("_row"))
    return numbered.join(others, "_row", "left_anti").drop("_row")


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents with a passage of a benchmark item."""
    return decontamination.without_items(documents, "text", table(spark, folder, "benchmark"), "item_id", "text")


def hide_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by pseudonyms and counts the characters anew."""
    hidden = pseudonyms.pseudonymise(documents, "text", pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return packing.pack_documents(documents, "doc_id", "text", tokenizer_path(), F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    rows = table(spark, folder, "documents")
    for name, apply in STAGES:
        former, rows = rows, stage(apply(spark, rows, folder), f"stage-{name.replace(' ', '-')}")
        if name != STAGES[0][0]:
            discard(former)
    return rows
