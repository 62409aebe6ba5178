"""Packs tokenised documents into sequences of one length, with as little room left as best-fit allows.

Documents become pieces of token ids. Sizes are whole numbers up to the
sequence length, so pieces of one size are interchangeable, and so are
sequences with one gap. Best-fit therefore works on whole classes: all pieces
of a size go to the sequences with the smallest gap that holds them, matched
by rank within the class, and their gaps shrink before the next sweep. Only
the number of pieces of each size reaches the driver; ranks and places are
computed by Spark.
"""

from __future__ import annotations

import base64
import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from tripmart.llm.staging import stage

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
# The token that the vocabulary has besides its merged bytes; its id follows theirs.
ADDED_TOKEN = "<|endoftext|>"
PIECE = "piece int, start long, length long, ids binary"
# Documents whose ids a task holds at a time.
DOCUMENTS_TOGETHER = 64
# Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    The vocabulary's rules never join characters across a space that follows a
    visible character, so a word with the space before it has the same ids in
    every text. Texts with other white space around their spaces are encoded whole,
    and so are those that contain the vocabulary's added token, which has an id of its own.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokenizer = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={ADDED_TOKEN: max(ranks.values()) + 1})
        self.known: dict[str, bytes | None] = {}

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_ordinary(text), "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        for word in words:
            self.known[word] = self.encode_whole(" " + word) if word and not word[0].isspace() and not word[-1].isspace() else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        out = []
        for text in texts:
            if ADDED_TOKEN in text:
                out.append(np.array(self.tokenizer.encode(text, allowed_special={ADDED_TOKEN}), "<u4").tobytes())
                continue
            first, *words = text.split(" ")
            known = self.known
            new = [w for w in set(words) if w not in known]
            if new:
                self.learn(new)
            ids = list(map(known.__getitem__, words))
            if None in ids or (words and (not first or first[-1].isspace())):
                out.append(self.encode_whole(text))
            else:
                out.append(self.encode_whole(first) + b"".join(ids))
        return out


def cut(ids: bytes, length: int) -> list[tuple]:
    """Pieces of a document's ids; only the first may be shorter than ``length``."""
    total = len(ids) // 4
    ends = range((total - 1) % length + 1, total + 1, length)
    starts = [0, *ends][:-1]
    return [(i, start, end - start, ids[4 * start : 4 * end]) for i, (start, end) in enumerate(zip(starts, ends))]


def best_fit(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple]:
    """Places for all pieces, given how many there are of each size.

    Sizes go from large to small. Each rule says: of the pieces of ``size``,
    those with ranks from ``first_rank`` to before ``end_rank`` fill sequences
    from ``sequence`` on, ``each`` pieces a sequence, from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences with it: first, number
    order: list[int] = []  # the gaps there are, ascending
    opened, rules = 0, []

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(order, gap)
            gaps[gap].append((first, number))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect.bisect_left(order, size)
            if at < len(order):
                gap = order[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            else:
                gap, first, number = length, opened, -(-left // (length // size))
                opened += number
            each = gap // size
            full = min(number, left // each)
            if full:
                rules.append((size, rank, rank + full * each, each, first, length - gap))
                leave(gap - each * size, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number and left:  # fewer are left than one sequence takes
                rules.append((size, rank, rank + left, left, first + full, length - gap))
                leave(gap - left * size, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(gap, first + full, number - full)
    return rules


def ranked(pieces: DataFrame) -> DataFrame:
    """Adds each piece's rank among those of its length, from 0.

    Pieces are numbered within the block they were written in, and blocks by
    the counts of those before, so that a length which a third of all pieces
    share is no single task's work.
    """
    inside = Window.partitionBy("block", "length").orderBy("row", "piece")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "block").count().select(
        F.col("length").alias("_length"), F.col("block").alias("_block"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    numbered = pieces.withColumn("rank", F.row_number().over(inside) - 1)
    return numbered.join(counts, (F.col("length") == F.col("_length")) & (F.col("block") == F.col("_block"))).withColumn(
        "rank", F.col("rank") + F.col("earlier")
    ).drop("_length", "_block", "earlier")


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Gives every piece a ``sequence_id`` and an ``offset`` in it, without gaps between pieces.

    ``pieces`` has ``row`` (a document's own number), ``piece``, ``length`` and
    any other columns, and must be stored, as it is read twice.
    """
    spark = pieces.sparkSession
    blocks = pieces.withColumn("block", F.shiftright("row", 33))
    counts = {r.length: r["count"] for r in blocks.groupBy("length").count().collect()}
    names = "_size long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"
    # The number of rules depends on the sequence length, not on the number of documents.
    rules = F.broadcast(spark.createDataFrame(best_fit(counts, length), names))
    fits = (F.col("length") == F.col("_size")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    place = F.col("rank") - F.col("first_rank")
    return ranked(blocks).join(rules, fits).withColumns({
        "sequence_id": F.col("first_sequence") + F.floor(place / F.col("each")),
        "offset": F.col("first_offset") + place % F.col("each") * F.col("length"),
    }).drop("block", "rank", *[field.split()[0] for field in names.split(", ")])


def cut_documents(batch: pa.RecordBatch, tokenizer: WordTokenizer, length: int) -> Iterator[pa.RecordBatch]:
    """The pieces of (row, doc_id, text), a few documents at a time, so that the ids of a whole batch are never held together."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    for low in range(0, batch.num_rows, DOCUMENTS_TOGETHER):
        part = batch.slice(low, DOCUMENTS_TOGETHER)
        cut_up = [cut(ids + end, length) for ids in tokenizer.encode([t or "" for t in part.column(2).to_pylist()])]
        origin = pa.array(np.repeat(np.arange(len(cut_up)), [len(pieces) for pieces in cut_up]))
        columns = zip(*[piece for pieces in cut_up for piece in pieces])
        found = [pa.array(values, kind) for values, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([part.column(0).take(origin), part.column(1).take(origin), *found], ["row", "doc_id", "piece", "start", "length", "ids"])


def tokenised_pieces(documents: DataFrame, key: str, text: str, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """A row for each piece of each document, with its ids; one closing id ends each document, and null counts as empty text."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        for batch in batches:
            yield from cut_documents(batch, tokenizer, length)

    return rows.mapInArrow(tokenize, StructType([*rows.schema.fields[:2], *StructType.fromDDL(PIECE).fields]))


def pack_documents(documents: DataFrame, key: str, text: str, tokenizer_file: str, *digests: Column, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenises and packs all documents. The ids themselves are stored unless ``digests`` (columns made from them) are wanted in their place."""
    pieces = tokenised_pieces(documents, key, text, tokenizer_file, length)
    kept = [F.col(c) for c in pieces.columns if c != "ids" or not digests]
    return pack(stage(pieces.select(*kept, *digests), "pieces"), length).drop("row")
