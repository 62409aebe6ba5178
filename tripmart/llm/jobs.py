"""Corpus jobs: each takes a session and the folder of the corpus tables and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripmart.llm import collocations, decontamination, language_id, language_model, packing, pseudonyms, quality_classifier, repeated_passages, secret_scan, similarity_join
from tripmart.llm import quality_rules as quality_rules_by_host


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str) -> Column:
    """Marks a quarter of all rows, by a checksum of their key, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a score, by a model fitted on rows that aren't held out."""
    documents = table(spark, folder, "documents")
    model = language_id.train_language_model(documents.where(~held_out("doc_id")), "text", "lang", "doc_id")
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"), language_id.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, by a network trained on labelled rows that aren't held out."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out("doc_id"))
    model = quality_classifier.train_quality_model(documents, labels, "text", "doc_id", "quality")
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality_classifier.quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it is kept, given its own and its source's failures."""
    judged = quality_rules_by_host.judge_documents(table(spark, folder, "documents"), "doc_id", "text", "source")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_failure_rate"
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The key set as ``tripmart.pseudonym.key``; without one, a new key for this call, which links values within its result only."""
    return spark.conf.get("tripmart.pseudonym.key", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), "text", pseudonym_key(spark))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places, and how many are copied examples or look live."""
    found = secret_scan.scan_documents(table(spark, folder, "documents"), "doc_id", "text", "source", "source")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"), secret_scan.joined_spans(F.col("spans")).alias("spans"),
        "n_examples", "n_live", "most_owners",
    )


def tokenizer_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names; executors need it at the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its token ids."""
    documents = table(spark, folder, "documents")
    packed = packing.pack_documents(documents, "doc_id", "text", tokenizer_path(), F.crc32("ids").alias("ids_crc32"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a passage of a benchmark item, and the edits between both."""
    return decontamination.contaminated(table(spark, folder, "documents"), "doc_id", "text", table(spark, folder, "benchmark"), "item_id", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of similar documents and the number of different texts that it is similar to."""
    return similarity_join.similar_documents(table(spark, folder, "documents"), "doc_id", "text").drop("row")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand in an earlier document are removed."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), "doc_id", "text")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of two to four words in each language."""
    return collocations.collocations(table(spark, folder, "documents"), "text", "lang")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, by a model of those that aren't held out (one in seven)."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(table(spark, folder, "documents"), "doc_id", "text", ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
