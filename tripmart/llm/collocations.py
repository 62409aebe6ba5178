"""Phrases of two to four words that occur together far more often than their parts do apart.

Phrases are counted with stripes: each prefix keys an associative counter of the
words that follow it. A task builds the stripes of its own texts, and these are
merged elementwise. A stripe is dealt by following word, so that even the
stripe of the most common prefix is merged in many places.

Texts are read once for each length. A phrase can't be frequent unless both of
its shorter parts are, so only those phrases are counted. The frequent parts
are marked in a bit table of fixed size. In a vast corpus it lets more phrases
through, which costs time and changes no result, as all counts are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripmart.llm.staging import discard, stage
from tripmart.llm.utf8 import text_bytes
from tripmart.llm.words import bounded, byte_table, chained, counted, dealt, words_of

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = byte_table(b" \t" + PIECE_ENDS)
ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
UNDETERMINED = "und"
MOST_WORDS = 4
# Bits of the table that marks frequent phrases (16 MB), which travel in parts.
TABLE_BITS, PART_BITS = 27, 6
# Words of the corpus for each part that stripes are merged in.
WORDS_PER_SHARD = 4_000_000


def language_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch of texts: their codes, which differ by language, where they begin and end, their pieces and their texts."""
    data, starts = text_bytes(batch["text"])
    codes, begin, end = words_of(data, starts, WORD_BYTES)
    text = np.searchsorted(starts, begin, "right") - 1
    languages = batch["lang"].dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.sha256(name.encode()).digest()[:8]) for name in languages.dictionary.to_pylist()] or [0], np.uint64)
    codes = chained(salts[languages.indices.to_numpy(zero_copy_only=False)][text], codes) if len(codes) else codes
    # A piece is told by the text that it lies in and the marks before it.
    return codes, begin, end, np.cumsum(ENDS_PIECE[data], dtype=np.int32)[begin] + text if len(begin) else begin, text


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a batch with its language, code and number of occurrences."""
    for batch in bounded(batches):
        data, _ = text_bytes(batch["text"])
        codes, begin, end, _, text = language_words(batch)
        distinct, at, counts = counted(codes)
        words = [data[a:b].tobytes().lower() for a, b in zip(begin[at].tolist(), end[at].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(text[at])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64())],
            ["lang", "word", "code", "times"],
        )


def marked(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes >> np.uint64(64 - TABLE_BITS)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def stripes(size: int, table: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of a batch's phrases of ``size`` words whose shorter parts are marked, with prefix, next word and occurrences."""
    words, _, _, piece, _ = language_words(batch)
    parts = words
    for more in range(1, size - 1):
        parts = chained(parts[:-1], words[more:])
    at = np.flatnonzero(piece[: len(piece) - size + 1] == piece[size - 1 :]) if len(words) >= size else np.zeros(0, np.int64)
    common = marked(table, parts)
    at = at[common[at] & common[at + 1]]
    prefix, following = parts[at], words[at + size - 1]
    codes, place, counts = counted(chained(prefix, following))
    return codes, prefix[place], following[place], counts


def merged(group: pa.Table, least: int) -> pa.Table:
    """Adds up the stripes of one shard, and keeps the phrases that are frequent."""
    prefix, following, times = (
        np.frombuffer(b"".join(group[name].to_pylist()), kind) for name, kind in (("prefix", np.uint64), ("following", np.uint64), ("times", np.uint32))
    )
    codes, at, totals = counted(chained(prefix, following), times.astype(np.int64))
    often = totals >= least
    at = at[often]
    columns = codes[often].view(np.int64), prefix[at].view(np.int64), following[at].view(np.int64), totals[often]
    return pa.table(dict(zip(("code", "prefix", "following", "times"), columns)))


def mark_frequent(frequent: DataFrame) -> np.ndarray:
    """The bit table of the phrases' codes, put together from parts that tasks make."""

    def part(key: tuple, group: pa.Table) -> pa.Table:
        at = group["code"].to_numpy().view(np.uint64) >> np.uint64(64 - TABLE_BITS)
        bits = np.zeros(1 << (TABLE_BITS - PART_BITS), bool)
        bits[at & np.uint64(len(bits) - 1)] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    # Only distinct places count, so a part can't hold more rows than bits.
    places = frequent.select(F.shiftleft(F.shiftrightunsigned("code", 64 - TABLE_BITS), 64 - TABLE_BITS).alias("code")).distinct()
    parts = places.groupBy(F.shiftrightunsigned("code", 64 - PART_BITS).cast("int").alias("part")).applyInArrow(part, "part int, bits binary")
    size = 1 << (TABLE_BITS - PART_BITS - 3)
    table = np.zeros(size << PART_BITS, np.uint8)
    for row in parts.toLocalIterator():
        table[row.part * size : (row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return table


def count_phrases(texts: DataFrame, size: int, parts: DataFrame, least: int, shards: int) -> DataFrame:
    """Frequent phrases of ``size`` words by code, with the codes of their prefix and last word. ``parts`` are the frequent ones of one word less."""
    table = texts.sparkSession.sparkContext.broadcast(mark_frequent(parts))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            codes, prefix, following, counts = stripes(size, table.value, batch)
            shard, cuts = dealt(codes, shards)
            blobs = [pa.array([column[cut].tobytes() for cut in cuts], pa.binary()) for column in (prefix, following, counts.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), *blobs], ["shard", "prefix", "following", "times"])

    partial = texts.mapInArrow(build, "shard long, prefix binary, following binary, times binary")
    return partial.groupBy("shard").applyInArrow(lambda group: merged(group, least), "code long, prefix long, following long, times long")


def frequent_phrases(documents: DataFrame, text: str, language: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to four words found ``least`` times or more in a language, and the number of words of each language."""
    texts = documents.select(F.col(text).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit(UNDETERMINED)).alias("lang"))
    counts = texts.mapInArrow(count_words, "lang string, word string, code long, times long")
    words = stage(counts.groupBy("lang", "word", "code").agg(F.sum("times").alias("times")), "words")
    totals = stage(words.groupBy("lang").agg(F.sum("times").alias("n")), "word-totals")
    shards = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_SHARD
    single = stage(words.where(F.col("times") >= least).select("lang", F.array("word").alias("words"), "code", "times"), "phrases-1")
    discard(words)
    found = [single]
    last = single.select(F.col("code").alias("following"), F.col("words").alias("last"))
    for size in range(2, MOST_WORDS + 1):
        longer = count_phrases(texts, size, found[-1], least, shards)
        first = found[-1].select("lang", F.col("words").alias("first"), F.col("code").alias("prefix"))
        named = longer.join(first, "prefix").join(last, "following")
        found.append(stage(named.select("lang", F.concat("first", "last").alias("words"), "code", "times"), f"phrases-{size}"))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]).drop("code"), totals


def collocations(documents: DataFrame, text: str, language: str, least: int = 30, cover: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language, ranked by how often their words occur together.

    A phrase of two to four words counts if it occurs ``least`` times or more.
    It is cut in two where that speaks most against it: the score is twice the
    phrase's occurrences (``a``) in a million of those of its parts (``l`` and ``r``).
    A phrase is left out if a longer frequent one covers ``cover`` percent of
    its occurrences. ``n`` is the number of words in the language.

    Capital ASCII letters count as small ones. Phrases don't reach across
    punctuation or lines. Null texts are empty, and a null language is ``und``.
    Repeated rows count each time. Other columns are ignored; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(documents, text, language, least)
    size = F.size("words")
    part = lambda start, length: F.slice("words", start, length)
    longer = phrases.where(size > 2)
    covered = longer.select("lang", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("words"), "times")
    covered = covered.groupBy("lang", "words").agg(F.max("times").alias("covered"))
    kept = phrases.where(size > 1).join(covered, ["lang", "words"], "left")
    kept = kept.where(F.col("covered").isNull() | (100 * F.col("covered") < cover * F.col("times")))
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    cuts = kept.select("lang", "words", F.col("times").alias("a"), cut).withColumns({"first": part(1, F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, size)})
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(side), F.col("times").alias(name)), ["lang", side])
    # Products may pass 64 bits, which whole decimals hold exactly.
    scored = cuts.withColumn("score", F.expr("(CAST(a AS DECIMAL(19, 0)) * 2000000) DIV (CAST(l AS DECIMAL(19, 0)) + r)"))
    worst = scored.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    named = worst.select("lang", F.array_join("words", " ").alias("phrase"), "a", "worst.l", "worst.r", "worst.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
