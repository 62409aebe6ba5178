"""Log probabilities of texts under a model of words and word pairs learned from the corpus.

How often each pair of words occurs is held in a log-frequency Bloom filter. A
count is rounded down to a power of 1.5, and the pair is put in the filter once
for each power up to it. To read a count, the filter is asked for one power
after the other until one isn't there. That takes about two bytes a pair.

The filter grows with the corpus, so it is never in one place. It is cut into
slices by the pairs' codes. Texts are encoded in chunks, and each chunk asks
every slice for its distinct pairs once. A worker holds one slice at a time.
Single words have exact counts, which are found the same way. So no common word
or pair makes a large group: it comes once from each chunk.

Codes have 64 bits. Two of a billion different words share one with a chance of
three in a hundred; they would then share their count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from tripmart.llm.decontamination import mixed
from tripmart.llm.staging import discard, stage
from tripmart.llm.utf8 import text_bytes
from tripmart.llm.words import bounded, byte_table, chained, counted, dealt, words_of

WORD_BYTES = byte_table(b" \t\n\x0b\x0c\r")
# The code of the token that ends each text; it also stands before the first word.
END = np.uint64(0)
WORDS, PAIRS = 0, 1
STEP = 1.5
# Bits of the filter for each entry, and how many of them an entry sets: less than one wrong answer in a hundred.
ENTRY_BITS, ENTRY_PROBES = 12, 4
# Tokens of the corpus for each slice of the model.
TOKENS_PER_SLICE = 4_000_000
# Text of each chunk. A pair that a chunk holds often is asked for once, so larger chunks ask for less.
CHUNK_BYTES = 10 << 20
# How many occurrences of a word the probabilities of single words count for, when the next word is foretold.
PRIOR = 200.0


def levels(counts: np.ndarray) -> np.ndarray:
    """The number of powers up to each count, 1 included; 0 for 0."""
    return np.where(counts > 0, np.floor(np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9) + 1, 0).astype(np.int64)


def least_count(level: np.ndarray) -> np.ndarray:
    """The smallest count that has this many levels."""
    return np.where(level > 0, np.ceil(STEP ** (level - 1.0) - 1e-9), 0)


def places(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """One of the bits of a filter that stand for each key at a level."""
    return mixed(keys * np.uint64(0xA24BAED4963EE407) + np.uint64(level * ENTRY_PROBES + probe)) % np.uint64(size)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A log-frequency Bloom filter of distinct keys, as packed bits."""
    depth = levels(counts)
    bits = np.zeros(8 + int(depth.sum()) * ENTRY_BITS & ~7, bool)
    for level in range(1, int(depth.max(initial=0)) + 1):
        for probe in range(ENTRY_PROBES):
            bits[places(keys[depth >= level], level, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little")


def read_filter(filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The level of each key: how many levels in a row are in the filter."""
    found = np.zeros(len(keys), np.uint8)
    alive, level = np.arange(len(keys)), 0
    while len(alive):
        found[alive] = level
        level += 1
        for probe in range(ENTRY_PROBES):
            at = places(keys[alive], level, probe, 8 * len(filter))
            alive = alive[(filter[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0]
    return found


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, bytes of the same rank together: most are small, and runs of zeros take little space."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of texts: its distinct words, and its tokens as numbers of these."""
    for batch in bounded(batches, CHUNK_BYTES):
        data, starts = text_bytes(batch["text"])
        words, begin, _ = words_of(data, starts, WORD_BYTES)
        lengths = np.diff(np.searchsorted(begin, starts)) + 1
        tokens = np.insert(words, np.cumsum(lengths - 1), END)
        distinct, index = np.unique(tokens, return_inverse=True)
        rows = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch[name]) for name in ("doc_id", "learned")]
        blobs = [pa.array([blob], pa.binary()) for blob in (lengths.tobytes(), distinct.tobytes(), packed(index))]
        yield pa.RecordBatch.from_arrays([*rows, *blobs], ["doc_id", "learned", "lengths", "words", "tokens"])


class Chunk:
    """The grams of one encoded chunk."""

    def __init__(self, row: dict):
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = unpacked(row["tokens"])
        self.learned = np.repeat(np.array(row["learned"], bool), self.lengths)

    def grams(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words or pairs, in order of their codes, and which of them stands at each token."""
        if kind == WORDS:
            return self.words, self.tokens
        codes = self.words[self.tokens]
        # Each text begins after the end of another one.
        return np.unique(chained(np.concatenate([[END], codes[:-1]]), codes), return_inverse=True)


def keys_of(kind: int, codes: np.ndarray) -> np.ndarray:
    """What a slice knows a gram by: words by their whole code, pairs by the half that didn't choose the slice."""
    return codes if kind == WORDS else codes.astype(np.uint32)


KEY_TYPES = {WORDS: np.uint64, PAIRS: np.uint32}


def ask(slices: int, to_learn: bool):
    """Sends the distinct grams of each chunk to their slices: those to learn with their number, or all of them with the chunk."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                for kind in (WORDS, PAIRS):
                    codes, index = chunk.grams(kind)
                    times = np.zeros(0, np.uint32)
                    if to_learn:
                        times = np.bincount(index[chunk.learned], minlength=len(codes)).astype(np.uint32)
                        codes, times = codes[times > 0], times[times > 0]
                    part, cuts = dealt(codes, slices)
                    keys = keys_of(kind, codes)
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array([kind] * len(part), pa.int32()), "part": pa.array(part, pa.int64()), "chunk": pa.array([row["chunk"]] * len(part), pa.int64()),
                        "keys": pa.array([keys[cut].tobytes() for cut in cuts], pa.binary()), "times": pa.array([packed(times[cut]) for cut in cuts], pa.binary()),
                    })

    return send


ASKED = "kind int, part long, chunk long, keys binary, times binary"


def learn_slice(key: tuple, group: pa.Table) -> pa.Table:
    """One slice of the model: exact counts of words, or the filter of pairs."""
    kind, part = (k.as_py() for k in key)
    keys = np.frombuffer(b"".join(group["keys"].to_pylist()), KEY_TYPES[kind]).astype(np.uint64)
    times = np.concatenate([unpacked(blob) for blob in group["times"].to_pylist()]).astype(np.int64)
    keys, _, times = counted(keys, times)
    known, values = (keys, times) if kind == WORDS else (build_filter(keys, times), times[:0])
    return pa.table({
        "kind": pa.array([kind], pa.int32()), "part": pa.array([part], pa.int64()), "known": pa.array([known.tobytes()], pa.binary()),
        "counts": pa.array([values.tobytes()], pa.binary()), "total": pa.array([int(times.sum())], pa.int64()), "distinct": pa.array([len(keys)], pa.int64()),
    })


def answer(key: tuple, asked: pa.Table, model: pa.Table) -> pa.Table:
    """What one slice knows of the grams that each chunk asks for: counts of words, levels of pairs."""
    kind, part = (k.as_py() for k in key)
    found = []
    known, counts = (model[name][0].as_py() if len(model) else b"" for name in ("known", "counts"))
    for keys in asked["keys"].to_pylist():
        keys = np.frombuffer(keys, KEY_TYPES[kind]).astype(np.uint64)
        if not known:
            values = np.zeros(len(keys), np.int64 if kind == WORDS else np.uint8)
        elif kind == WORDS:
            words = np.frombuffer(known, np.uint64)
            at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
            values = np.where(words[at] == keys, np.frombuffer(counts, np.int64)[at], 0)
        else:
            values = read_filter(np.frombuffer(known, np.uint8), keys)
        found.append(values.tobytes())
    rows = len(asked)
    return pa.table({"chunk": asked["chunk"], "kind": pa.array([kind] * rows, pa.int32()), "part": pa.array([part] * rows, pa.int64()), "found": pa.array(found, pa.binary())})


def score_chunk(tokens: int, distinct: int, encoded: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores the texts of a chunk by what the slices know of its words and pairs."""
    row = encoded.to_pylist()[0]
    chunk = Chunk(row)
    found = sorted(zip(answers["kind"].to_pylist(), answers["part"].to_pylist(), answers["found"].to_pylist()))
    counts, pairs = (np.frombuffer(b"".join(values for k, _, values in found if k == kind), np.int64 if kind == WORDS else np.uint8) for kind in (WORDS, PAIRS))
    count = counts[chunk.tokens]
    before = np.concatenate([counts[chunk.words == END], count[:-1]])
    together = least_count(pairs)[chunk.grams(PAIRS)[1]]
    single = (count + 1) / (tokens + distinct + 1)
    smoothed = (together + PRIOR * single) / (before + PRIOR)
    first = np.cumsum(chunk.lengths) - chunk.lengths
    return pa.table({
        "doc_id": encoded["doc_id"].combine_chunks().flatten(), "learned": encoded["learned"].combine_chunks().flatten(),
        "n_tokens": chunk.lengths, "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
        "base_score": np.add.reduceat(np.log10(single), first), "score": np.add.reduceat(np.log10(smoothed), first),
    })


def score_texts(documents: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """The log10 probability of every text, by a model of the texts for which ``learn`` holds.

    ``score`` is the model's: each word given the one before, smoothed with the
    probabilities of single words. ``base_score`` is that of single words alone,
    with one added to each count. Words are parted by white space, capital ASCII
    letters count as small ones, and the end of a text is a token as well.
    ``n_known`` tokens of the text's ``n_tokens`` were learned, from ``train_tokens`` in all.

    Null texts are empty. Repeated rows are scored, and learned from, each time;
    a null ``learn`` counts as false. Other columns are ignored. An empty table gives no rows, and if there is nothing to learn from, all words are unknown.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType
    blobs = [StructField(name, BinaryType()) for name in ("lengths", "words", "tokens")]
    schema = StructType([StructField("doc_id", ArrayType(kind)), StructField("learned", ArrayType(BooleanType())), *blobs])
    encoded = stage(rows.mapInArrow(encode, schema).withColumn("chunk", F.monotonically_increasing_id()), "encoded-texts")
    slices = 1 + (encoded.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0) // TOKENS_PER_SLICE
    learned = encoded.mapInArrow(ask(int(slices), True), ASKED).groupBy("kind", "part")
    model = stage(learned.applyInArrow(learn_slice, "kind int, part long, known binary, counts binary, total long, distinct long"), "language-model")
    tokens, distinct = (x or 0 for x in model.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct")).first())
    asked = encoded.mapInArrow(ask(int(slices), False), ASKED).groupBy("kind", "part")
    answers = stage(asked.cogroup(model.groupBy("kind", "part")).applyInArrow(answer, "chunk long, kind int, part long, found binary"), "model-answers")
    discard(model)
    result = StructType([
        StructField("doc_id", kind), StructField("learned", BooleanType()), StructField("n_tokens", LongType()), StructField("n_known", LongType()),
    ]).add("base_score", "double").add("score", "double")
    scored = encoded.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda left, right: score_chunk(tokens, distinct, left, right), result)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
