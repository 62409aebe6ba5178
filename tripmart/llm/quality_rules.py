"""Quality rules for documents and for the hosts they come from.

Each document is measured and judged by base rules. A host (site, domain,
source) is then judged by how many of its documents fail: the observed rate is
shrunk towards the corpus by a beta prior fitted to all hosts, so that a host
with three documents isn't condemned on three failures alone. The host's
verdict holds for all of its documents.

Built from Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.staging import stage

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
# A text has fewer than 2^30 words, as it has fewer than 2^31 bytes.
PLACE_BITS = (1 << 30) - 1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host is refused when more than this share of its documents is expected to fail.
MAX_HOST_FAILURE = 0.5


def window_hash(hashes: Column, at: Column) -> Column:
    """Hash of the three words from the given place on."""
    return F.xxhash64(F.get(hashes, at), F.get(hashes, at + 1), F.get(hashes, at + 2))


def with_equal_neighbour(ordered: Column, value) -> Column:
    """The elements of a sorted array whose value equals that of the element before or after."""
    return F.filter(ordered, lambda x, i: value(x).eqNullSafe(value(F.get(ordered, i - 1))) | value(x).eqNullSafe(value(F.get(ordered, i + 1))))


def repeated_words(marked: Column) -> Column:
    """Words inside the three-word windows whose places are given in order; a word in two windows counts once."""
    reach = F.transform(marked, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(marked, i + 1) - at, F.lit(3))))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)


def measure_documents(documents: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, and whether it fails the base rules.

    Words are runs of characters other than space and the controls from tab to
    carriage return. A null text has no words. Equal three-word windows are
    found by their 64-bit hash, sorted within the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        F.col(key).alias("doc_id"), F.col(host).cast("string").alias("host"), whole.alias("text"),
        F.filter(F.split(whole, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    words, hashes = F.col("words"), F.col("hashes")
    hashed = split.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
    # Numbers sort much faster than structs: the upper bits of a window's hash, then its place.
    packed = F.transform(hashes, lambda w, i: window_hash(hashes, i).bitwiseAND(F.lit(~PLACE_BITS)).bitwiseOR(i.cast("long")))
    ordered = hashed.withColumn("packed", F.sort_array(F.slice(packed, 1, F.greatest(F.size(words) - 2, F.lit(0)))))
    likely = with_equal_neighbour(F.col("packed"), lambda x: F.shiftright(x, 30))
    places = F.transform(likely, lambda x: x.bitwiseAND(F.lit(PLACE_BITS)).cast("int"))
    # The few that share these bits are compared by the whole hash.
    exact = ordered.withColumn("places", places).withColumn(
        "exact", F.sort_array(F.transform("places", lambda at: F.struct(window_hash(hashes, at).alias("hash"), at.alias("at"))))
    )
    again = with_equal_neighbour(F.col("exact"), lambda x: x["hash"])
    counted = exact.withColumn("marked", F.sort_array(F.transform(again, lambda w: w["at"]))).select(
        "doc_id", "host", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("marked")).alias("n_repeat_words"),
    )
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return counted.withColumns({"too_short": too_short, "repetitive": repetitive, "base_failed": too_short | repetitive})


def host_verdicts(measured: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """A row for each host: failures by rule, the shrunk failure rate and whether the host is refused.

    The beta prior comes from the hosts' own rates by the method of moments:
    their mean, and their variance beyond what chance gives hosts of that size.
    """
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("host_documents"),
        *[F.count_if(rule).alias(f"host_{rule}") for rule in ("too_short", "repetitive", "base_failed")],
    )
    rate = F.col("host_base_failed") / F.col("host_documents")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("host_documents")).alias("chance")).first()
    mean = min(max(moments.mean or 0.0, 1e-6), 1 - 1e-6)
    between = max((moments.spread or 0.0) - mean * (1 - mean) * (moments.chance or 0.0), 1e-4 * mean * (1 - mean))
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("host_base_failed") + mean * strength) / (F.col("host_documents") + strength)
    return hosts.withColumn("host_failure_rate", shrunk).withColumn("host_refused", F.col("host_failure_rate") > max_failure)


def judge_documents(documents: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Every document with its measures, its host's failure rate and the final verdict ``kept``.

    A document without a host is judged by the base rules alone. Repeated rows
    stay repeated, and an empty table gives an empty result. The measures are
    staged once, without the texts, for the count by host and for the verdict.
    """
    measured = stage(measure_documents(documents, key, text, host), "text-measures")
    verdicts = host_verdicts(measured).select(F.col("host").alias("judged"), "host_failure_rate", "host_refused")
    joined = measured.join(verdicts, F.col("host") == F.col("judged"), "left")
    return joined.drop("judged").withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_refused", F.lit(False)))
