"""Removes passages of 50 bytes or more that stand in an earlier document.

Built on prefix-free parsing. Every 50-byte window of a text has an anchor: the
24-byte string in it whose hash is least. Windows with one anchor in a row make
a phrase, so equal passages are parsed alike wherever they stand. What repeats
is then found among phrases, not bytes: anchors that occur in one text only are
put aside, equal phrases are one entry of a dictionary that knows the smallest
document holding it, and only where phrases differ but share their anchor (at
the ends of repeated passages) are single windows compared.

Document numbers decide which document is earlier. Texts are UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripmart.llm.decontamination import mixed
from tripmart.llm.staging import discard, stage
from tripmart.llm.utf8 import text_bytes

WINDOW = 50
ANCHOR = 24
BYTES_AT_ONCE = 2 << 20
WINDOWS_AT_ONCE = 16 << 10
# Bytes of text whose anchors one group holds.
BYTES_PER_GROUP = 64 << 20
# Anchors with at most this many phrases have them compared in one task, which sorts about so many windows.
PHRASES_TOGETHER = 1000
WINDOWS_PER_TASK = 1 << 20
BASE = 0x9E3779B97F4A7C15

SHARED = "text_hash long, anchors array<int>"
SENT = "group long, known boolean, texts array<long>, counts array<int>, anchors array<int>"
PHRASES = "text_hash long, doc_id long, at long, anchor long, phrase long, bytes binary"


def window_anchors(data: np.ndarray) -> np.ndarray:
    """The least hash of an anchor-sized string in each window of the data, in parts that a processor's cache holds."""
    starts = range(0, len(data) - WINDOW + 1, WINDOWS_AT_ONCE)
    return np.concatenate([least_hashes(data[at : at + WINDOWS_AT_ONCE + WINDOW - 1]) for at in starts])


def least_hashes(data: np.ndarray) -> np.ndarray:
    hashed, size = data.astype(np.uint64) + np.uint64(1), 1
    parts = {1: hashed}
    while size < 16:
        factor = np.uint64(pow(BASE, size, 1 << 64))
        hashed = hashed[:-size] * factor + hashed[size:]
        size *= 2
        parts[size] = hashed
    long = parts[16][: len(data) - ANCHOR + 1] * np.uint64(pow(BASE, 8, 1 << 64)) + parts[8][16:]
    least, size, reach = mixed(long), 1, WINDOW - ANCHOR + 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(data) - WINDOW + 1], least[reach - size :])


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of some 2 MB: first and end row, bytes, and where each text starts."""
    data, starts = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + BYTES_AT_ONCE, "right")) - 1)
        yield low, high, data[starts[low] : starts[high]], starts[low : high + 1] - starts[low]
        low = high


def phrase_starts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and text of each phrase. No phrase crosses texts."""
    if len(data) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchors = window_anchors(data)
    changed = np.ones(len(anchors), bool)
    changed[1:] = anchors[1:] != anchors[:-1]
    changed[starts[starts < len(anchors)]] = True
    at = np.flatnonzero(changed)
    text = np.searchsorted(starts, at, "right") - 1
    whole = at + WINDOW <= starts[text + 1]
    return anchors[at[whole]], at[whole], text[whole]


def send_anchors(groups: int):
    """Each batch sends an anchor once: with its text if one text has it, else as known to be shared."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["text_hash"].to_numpy()
            for low, high, data, starts in blocks(batch["text"]):
                anchors, _, text = phrase_starts(data, starts)
                once = np.zeros(high - low, bool)
                once[np.unique(names[low:high], return_index=True)[1]] = True
                anchors, text = anchors[once[text]], text[once[text]]
                order = np.argsort(anchors, kind="stable")
                anchors, text = anchors[order], text[order]
                # The sort keeps the order of texts, so an anchor's rows of one text follow each other.
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                anchors, holders = anchors[new], names[low:high][text[new]].view(np.uint64)
                first = np.ones(len(anchors) + 1, bool)
                first[1:-1] = anchors[1:] != anchors[:-1]
                known, first = ~(first[:-1] & first[1:]), first[:-1]
                group = (anchors >> np.uint64(32)) % np.uint64(groups)
                chosen = np.flatnonzero(first)
                chosen = chosen[np.argsort(group[chosen], kind="stable")]
                parts = np.split(chosen, np.flatnonzero(np.diff(group[chosen])) + 1) if len(chosen) else []
                yield sent([(int(group[c[0]]), False, np.where(known[c], np.uint64(0), holders[c]), anchors[c]) for c in parts])
                if known.any():
                    # These need no answer, so any group may carry them.
                    yield sent([(int(anchors[0] % np.uint64(groups)), True, holders[known], anchors[known])])

    return send


def sent(rows: list[tuple]) -> pa.RecordBatch:
    packed = [[], [], []]
    for _, _, texts, anchors in rows:
        order = np.argsort(texts, kind="stable")
        names, counts = np.unique(texts, return_counts=True)
        for out, values in zip(packed, (names.view(np.int64), counts.astype(np.int32), anchors[order].astype(np.uint32).view(np.int32))):
            out.append(values)
    kinds = (pa.int64(), pa.int32(), pa.int32())
    arrays = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.bool_())]
    return pa.RecordBatch.from_arrays(arrays + [pa.array(p, pa.list_(k)) for p, k in zip(packed, kinds)], ["group", "known", "texts", "counts", "anchors"])


def shared_anchors(table: pa.Table) -> pa.Table:
    """For each text of a group the anchors that other texts have too."""
    values = [table[c].combine_chunks().flatten().to_numpy() for c in ("texts", "counts", "anchors")]
    texts, anchors = np.repeat(values[0], values[1]), values[2]
    known = np.repeat(table["known"].to_numpy(), np.diff(table["anchors"].combine_chunks().offsets.to_numpy()))
    order = np.lexsort((texts, anchors))
    a, t, k = anchors[order], texts[order], known[order]
    new = np.concatenate([[True], a[1:] != a[:-1]])
    run = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    several = (t[first] != t[np.append(first[1:], len(t)) - 1]) | (t[first] == 0)
    chosen = (several[run] | k) & (t != 0)
    a, t = a[chosen], t[chosen]
    order = np.argsort(t, kind="stable")
    names, begins = np.unique(t[order], return_index=True)
    return pa.table({"text_hash": names, "anchors": pa.ListArray.from_arrays(np.append(begins, len(t)).astype(np.int32), pa.array(a[order]))})


def shared_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each text whose anchor another text has too."""
    for batch in batches:
        names, owners = batch["text_hash"].to_numpy(), batch["doc_id"].to_numpy()
        for low, high, data, starts in blocks(batch["text"]):
            anchors, at, text = phrase_starts(data, starts)
            end = np.minimum(np.append(at[1:], len(data)) - 1 + WINDOW, starts[text + 1])
            rows = []
            bounds = np.searchsorted(text, np.arange(high - low + 1))
            for i in range(high - low):
                own = slice(bounds[i], bounds[i + 1])
                wanted = np.unique(batch["anchors"][low + i].values.to_numpy())
                for k in np.flatnonzero(np.isin(anchors[own].astype(np.uint32).view(np.int32), wanted)) + bounds[i]:
                    phrase = data[at[k] : end[k]].tobytes()
                    digest = int.from_bytes(hashlib.blake2b(phrase, digest_size=8).digest(), "little", signed=True)
                    rows.append((names[low + i], owners[low + i], at[k] - starts[i], int(anchors[k].view(np.int64)), digest, phrase))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in PHRASES.split(", ")])


def repeated_windows(phrases: DataFrame) -> DataFrame:
    """For each text the windows that an earlier document has, as runs of a first window and a number, less those marked as new. Deletes the staged phrases."""
    dictionary = phrases.groupBy("anchor", "phrase").agg(F.min("doc_id").alias("first"))
    several = dictionary.groupBy("anchor").agg(F.count("*").alias("phrases"))
    entries = stage(dictionary.join(several, "anchor").select(F.col("anchor").alias("_anchor"), F.col("phrase").alias("_phrase"), "first", "phrases"), "phrase-entries")
    placed = phrases.join(entries, (F.col("anchor") == F.col("_anchor")) & (F.col("phrase") == F.col("_phrase")))
    # Only the first holder of a phrase can have windows that are new and others that aren't.
    end = (F.col("first") == F.col("doc_id")) & (F.col("phrases") > 1)
    placed = placed.where((F.col("first") < F.col("doc_id")) | end).select(
        "text_hash", "doc_id", "at", "anchor", "phrases", (F.length("bytes") - WINDOW + 1).alias("number"), F.when(end, F.col("bytes")).alias("bytes")
    )
    placed = stage(placed, "placed-phrases")
    discard(phrases, entries)
    whole = placed.where("bytes is null").select("text_hash", "doc_id", "at", "number", F.lit(False).alias("new"))
    ends = placed.where("bytes is not null")
    parts = stage(windows_with_few_phrases(ends).unionByName(windows_with_many_phrases(ends)), "repeated-windows")
    return whole.unionByName(parts).groupBy("text_hash", "doc_id").agg(F.collect_list(F.struct("at", "number", "new")).alias("repeated"))


def single_windows(phrases: DataFrame) -> DataFrame:
    """Every window of the phrases. Two independent hashes of 64 bits, of the window and of its anchor, stand for it."""
    shifted = phrases.select("text_hash", "doc_id", "at", "anchor", "bytes", F.explode(F.sequence(F.lit(0), F.col("number") - 1)).alias("shift"))
    window = F.xxhash64(F.substring("bytes", F.col("shift") + 1, F.lit(WINDOW)))
    return shifted.select("text_hash", "doc_id", (F.col("at") + F.col("shift")).alias("at"), "anchor", window.alias("window"))


def windows_with_few_phrases(phrases: DataFrame) -> DataFrame:
    """Windows that an earlier document has. Phrases are sent to their anchor's task and cut into windows there, which saves sending these."""
    few = phrases.where(F.col("phrases") <= PHRASES_TOGETHER)
    tasks = (few.agg(F.sum("number")).first()[0] or 0) // WINDOWS_PER_TASK + 1
    earliest = F.min("doc_id").over(Window.partitionBy("anchor", "window"))
    found = single_windows(few.repartition(tasks, "anchor")).withColumn("earliest", earliest)
    return found.where("earliest < doc_id").select("text_hash", "doc_id", "at", F.lit(1).alias("number"), F.lit(False).alias("new"))


def windows_with_many_phrases(phrases: DataFrame) -> DataFrame:
    """The same for anchors with more phrases than a task should hold: the whole phrases, less the windows that no earlier document has.

    Windows are dealt out one by one. Each task first keeps those of its
    earliest document, so a window that many documents share is sent a few times only.
    """
    many = phrases.where(F.col("phrases") > PHRASES_TOGETHER)
    place = F.rank().over(Window.partitionBy("anchor", "window").orderBy("doc_id"))
    new = single_windows(many).withColumn("place", place).where("place = 1")
    return many.select("text_hash", "doc_id", "at", "number", F.lit(False).alias("new")).unionByName(
        new.select("text_hash", "doc_id", "at", F.lit(1).alias("number"), F.lit(True).alias("new"))
    )


REMOVED = "struct<removed:long,spans:long,kept:binary>"


def covered(size: int, at: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """Which of so many places lie in a run, given where runs start and how long they are."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + number, -1)
    return np.cumsum(edges)[:-1] > 0


def without_windows(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """The bytes removed, their maximal runs, and what is left of each text."""
    rows = []
    for text, windows in zip(texts, repeated):
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        at, number, new = (windows.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        windows_gone = covered(len(data), at[~new], number[~new]) & ~covered(len(data), at[new], number[new])
        gone = covered(len(data), np.flatnonzero(windows_gone), WINDOW)
        rows.append({"removed": int(gone.sum()), "spans": int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), "kept": data[~gone].tobytes()})
    return pa.array(rows, pa.struct([("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_passages(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every document's size, removed bytes and runs, and the digest of the bytes that are left.

    ``key`` is a whole number. Null texts are empty. A document without a
    number is neither earlier nor later than others and keeps its text. Of
    equal texts the one with the smallest number stands for all: the others
    lose all of it if it has 50 bytes or more.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    read = documents.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(whole).alias("text_hash"), whole.alias("text"))
    sizes = stage(read.select("doc_id", "text_hash", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256")), "text-sizes")
    long = sizes.where((F.col("n_bytes") >= WINDOW) & F.col("doc_id").isNotNull())
    owners = long.groupBy("whole_sha256", "text_hash").agg(F.min("doc_id").alias("owner"))
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    able = read.where(F.octet_length("text") >= WINDOW).where(F.col("doc_id").isNotNull())
    sends = able.select("text_hash", "text").mapInArrow(send_anchors(-(-total // BYTES_PER_GROUP) + 1), SENT)
    shared = stage(sends.groupBy("group").applyInArrow(shared_anchors, SHARED), "shared-anchors")
    asked = shared.groupBy("text_hash").agg(F.flatten(F.collect_list("anchors")).alias("anchors")).join(owners, "text_hash")
    asked = asked.select(F.col("text_hash").alias("_hash"), "anchors", "owner")
    likely = able.join(asked, (F.col("text_hash") == F.col("_hash")) & (F.col("doc_id") == F.col("owner"))).select("text_hash", "doc_id", "text", "anchors")
    phrases = stage(likely.mapInArrow(shared_phrases, PHRASES), "phrases")
    discard(shared)
    repeated = repeated_windows(phrases).select(F.col("text_hash").alias("_hash"), F.col("doc_id").alias("_doc"), "repeated")
    cut = able.join(repeated, (F.col("text_hash") == F.col("_hash")) & (F.col("doc_id") == F.col("_doc")))
    cut = cut.select("_hash", "_doc", F.arrow_udf(without_windows, REMOVED)("text", "repeated").alias("r"))
    cut = cut.select("_hash", "_doc", "r.removed", "r.spans", F.sha2("r.kept", 256).alias("sha256")).dropDuplicates(["_hash", "_doc"])
    owned = owners.select(F.col("whole_sha256").alias("_sha256"), "owner")
    joined = sizes.join(owned, F.col("whole_sha256") == F.col("_sha256"), "left")
    joined = joined.join(cut, (F.col("text_hash") == F.col("_hash")) & (F.col("doc_id") == F.col("_doc")), "left")
    copy = F.coalesce(F.col("doc_id") > F.col("owner"), F.lit(False))
    first = F.coalesce(F.col("doc_id") == F.col("owner"), F.lit(False)) & F.col("removed").isNotNull()
    pick = lambda of_copy, of_first, of_other: F.when(copy, of_copy).when(first, of_first).otherwise(of_other)
    return joined.select(
        "doc_id", "n_bytes", pick(F.col("n_bytes"), F.col("removed"), F.lit(0).cast("long")).alias("n_removed"),
        pick(F.lit(1).cast("long"), F.col("spans"), F.lit(0).cast("long")).alias("n_spans"),
        pick(F.sha2(F.lit(""), 256), F.col("sha256"), F.col("whole_sha256")).alias("kept_sha256"),
    )
