"""Finds passages of benchmark items in documents, also when words were changed, added or left out.

Texts are compared as words. The CGK embedding turns edit distance into
Hamming distance: a random walk reads a window, and at each step a random bit
drawn for (step, word) says whether to move on or to read the same word again.
Two windows that differ by a few edits soon read the same words at the same
steps. A sample of a few steps is therefore a locality-sensitive key. Each item
is sampled repeatedly, from windows that begin at different words, until the
wanted recall is reached; the document windows that agree are then compared by
exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.staging import discard, stage
from tripmart.llm.utf8 import text_bytes

MATCHES = "array<struct<item:string,edits:int,words:int,word:long>>"
# Edits allowed for each word of an item.
MAX_EDITS = 0.2
RECALL = 0.99
# Items with fewer words are found only word for word.
MIN_EDITED_WORDS = 8
# Items with fewer words are too common to prove anything and are left out.
MIN_ITEM_WORDS = 5
# Steps of the walk that a key samples besides the first.
SAMPLED_STEPS = 2
# Items scanned for in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 20_000
BYTES_AT_ONCE = 2 << 20

# Lower-case letters, digits and all bytes beyond ASCII make words.
WORD_BYTES = np.zeros(256, np.uint64)
WORD_BYTES[48:58] = np.arange(48, 58)
WORD_BYTES[97:123] = np.arange(97, 123)
WORD_BYTES[128:] = np.arange(128, 256)
# The same words as a pattern for lower-case text. Thai, Lao, Chinese and Japanese put no spaces between words, so each character is one.
WORD = r"[\x{E00}-\x{EFF}\x{3000}-\x{9FFF}]|[0-9a-z\x{80}-\x{DFF}\x{F00}-\x{2FFF}\x{A000}-\x{10FFFF}]+"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_starts(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where words start, given which bytes are inside words. Characters of scripts without spaces are words of their own."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = starts[starts < len(data)]
    opens[edges] = inside[edges]
    # In UTF-8 these first bytes stand for U+3000 to U+9FFF; U+0E00 to U+0EFF take a look at the second byte.
    alone = np.flatnonzero(data - np.uint8(0xE3) < 7)
    southern = np.flatnonzero(data == 0xE0)
    alone = np.concatenate([alone, southern[data[southern + 1] - np.uint8(0xB8) < 4]])
    after = alone[alone + 3 < len(data)] + 3
    opens[alone] = True
    opens[after] = inside[after]
    return np.flatnonzero(opens)


def word_symbols(data: np.ndarray, starts: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, and the place where each text's words start. Bytes with value 0 in ``word_bytes`` part words."""
    values = word_bytes[data]
    inside = values > 0
    begin = word_starts(data, starts, inside)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    places = np.flatnonzero(inside)
    first = np.searchsorted(places, begin)
    depth = np.arange(len(places)) - np.repeat(first, np.diff(np.append(first, len(places))))
    powers = np.cumprod(np.full(int(depth.max()) + 1, 0x100000001B3, np.uint64))
    return mixed(np.add.reduceat(values[places] * powers[depth], first)), np.searchsorted(begin, starts)


@dataclass
class Probes:
    """Sampled keys of all items, ordered by the word that each window begins with."""

    words: list[np.ndarray]
    first: np.ndarray
    item: np.ndarray
    offset: np.ndarray  # of the window in its item
    seed: np.ndarray
    steps: np.ndarray  # (probes, SAMPLED_STEPS), ascending
    expected: np.ndarray  # the words read at these steps


def walk(words: np.ndarray, at: np.ndarray, seed: np.ndarray, steps: np.ndarray, expected: np.ndarray | None = None):
    """Walks from each place; gives the words read at the sampled steps or, with ``expected``, which walks read just those."""
    read = np.zeros(steps.shape, np.uint64)
    alive = np.arange(len(at))
    at = at.copy()
    for step in range(int(steps.max(initial=-1)) + 1):
        now = words[np.minimum(at[alive], len(words) - 1)]
        due = steps[alive] == step
        if due.any():
            rows, columns = np.nonzero(due)
            read[alive[rows], columns] = now[rows]
            keep = steps[alive, -1] > step
            if expected is not None:
                keep &= ~(due & (now[:, None] != expected[alive])).any(1)
            alive, now = alive[keep], now[keep]
        at[alive] += (mixed(now ^ (seed[alive] + np.uint64(step))) >> np.uint64(63)).astype(np.int64)
        if not len(alive):
            break
    return read if expected is None else (read == expected).all(1)


def probes_of(items: list[str], recall: float = RECALL, seed: int = 3) -> Probes:
    """Samples each item often enough to find a passage with the most edits allowed at the wanted recall.

    A window is found when the words that it begins with and that are sampled
    are free of edits and the walk reads them in step, for which some of the
    words between must be free of edits too. Windows begin with an item's longest words, as these are rare.
    """
    rng = np.random.default_rng(seed)
    hit = (1 - MAX_EDITS) ** (2 * SAMPLED_STEPS + 1)
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - hit))
    words, rows = [], []
    for number, text in enumerate(items):
        data = np.frombuffer((text or "").lower().encode(), np.uint8)
        symbols, _ = word_symbols(data, np.array([0, len(data)]))
        words.append(symbols)
        if len(symbols) < MIN_ITEM_WORDS:
            continue
        inside = WORD_BYTES[data] > 0
        lengths = np.add.reduceat(inside.astype(np.int64), word_starts(data, np.array([0]), inside))
        able = np.arange(len(symbols) - SAMPLED_STEPS)
        starts = able[np.argsort(-lengths[able], kind="stable")][:repeats]
        for start in np.resize(starts, repeats):
            span = min(2 * (len(symbols) - int(start)) - 2, 2 * MIN_EDITED_WORDS)
            steps = np.sort(rng.choice(np.arange(1, max(span, SAMPLED_STEPS) + 1), SAMPLED_STEPS, replace=False))
            rows.append((symbols[start], number, start, rng.integers(1 << 62), steps))
    rows.sort(key=lambda r: int(r[0]))
    steps = np.array([r[4] for r in rows], np.int64).reshape(len(rows), SAMPLED_STEPS)
    first, seeds = (np.array([r[i] for r in rows], np.uint64) for i in (0, 3))
    item, offset = (np.array([r[i] for r in rows], np.int64) for i in (1, 2))
    begins = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    joined = np.concatenate([*words, np.zeros(1, np.uint64)])
    expected = walk(joined, begins[item] + offset, seeds, steps) if rows else np.zeros((0, SAMPLED_STEPS), np.uint64)
    return Probes(words, first, item, offset, seeds, steps, expected)


def edit_distance(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Fewest edits between the item and any stretch of each passage (rows of words)."""
    column = np.arange(passages.shape[1] + 1)
    costs = np.zeros((len(passages), len(column)), np.int64)
    for i, word in enumerate(item, 1):
        best = np.empty_like(costs)
        best[:, 0] = i
        best[:, 1:] = np.minimum(costs[:, :-1] + (passages != word), costs[:, 1:] + 1)
        costs = np.minimum.accumulate(best - column, axis=1) + column
    return costs.min(1)


def search(probes: Probes, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Text, item, edits, item's words and first word of the passage for each item found in each text."""
    if not len(words) or not len(probes.first):
        return []
    low, high = np.searchsorted(probes.first, words, "left"), 0
    hits = np.flatnonzero(probes.first[np.minimum(low, len(probes.first) - 1)] == words)
    low, high = low[hits], np.searchsorted(probes.first, words[hits], "right")
    place = np.repeat(hits, high - low)
    probe = np.arange(len(place)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
    same = walk(words, place, probes.seed[probe], probes.steps[probe], probes.expected[probe])
    place, probe = place[same], probe[same]
    text = np.searchsorted(starts, place, "right") - 1
    found: dict[tuple[int, int], tuple[int, int]] = {}
    candidates = np.unique(np.stack([probes.item[probe], text, place - probes.offset[probe]], 1), axis=0)
    for item in np.unique(candidates[:, 0]):
        wanted = probes.words[item]
        allowed = int(MAX_EDITS * len(wanted)) if len(wanted) >= MIN_EDITED_WORDS else 0
        own = candidates[candidates[:, 0] == item]
        reach = np.arange(-allowed, len(wanted) + allowed)
        for rows in np.array_split(own, max(1, len(own) // 2000)):
            at = rows[:, 2, None] + reach
            inside = (at >= starts[rows[:, 1], None]) & (at < starts[rows[:, 1] + 1, None])
            passages = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
            for (_, owner, begin), edits in zip(rows.tolist(), edit_distance(wanted, passages).tolist()):
                if edits <= allowed:
                    key = (owner, int(item))
                    found[key] = min(found.get(key, (edits, begin)), (edits, begin))
    return [(owner, item, edits, len(probes.words[item]), max(0, begin - int(starts[owner]))) for (owner, item), (edits, begin) in sorted(found.items())]


def items_found(text: Column, items: dict[str, str]) -> Column:
    """For each text the items (name to text) that it has a passage of, by name; null texts have none."""
    probes, names = probes_of(list(items.values())), list(items)

    @F.arrow_udf(MATCHES)
    def find(column: pa.Array) -> pa.Array:
        data, starts = text_bytes(column)
        rows: list[list[dict]] = [[] for _ in range(len(column))]
        low = 0
        while low < len(column):
            high = max(low + 1, int(np.searchsorted(starts, starts[low] + BYTES_AT_ONCE, "right")) - 1)
            words, begins = word_symbols(data[starts[low] : starts[high]], starts[low : high + 1] - starts[low])
            for owner, item, edits, size, word in search(probes, words, begins):
                rows[low + owner].append({"item": names[item], "edits": edits, "words": size, "word": word})
            low = high
        kind = pa.struct([("item", pa.string()), ("edits", pa.int32()), ("words", pa.int32()), ("word", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return find.asNondeterministic()(F.lower(text))


def digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def item_blocks(items: DataFrame, text: str) -> Iterator[dict[str, str]]:
    """The different texts of all items long enough to be searched for, by digest, in blocks of ``ITEMS_AT_ONCE``; only the last is smaller."""
    long_enough = F.size(F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD), F.lit(0))) >= MIN_ITEM_WORDS
    rows = items.where(long_enough).select(digest(text).alias("item"), text).distinct().orderBy("item").toLocalIterator()
    while block := {r[0]: r[1] for r in islice(rows, ITEMS_AT_ONCE)}:
        yield block


def contaminated(documents: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """A row for each document and benchmark item of which it has a passage: the edits, the item's words and the passage's first word.

    Repeated documents give repeated rows, and without items the result is empty.
    Items of five to seven words must be there word for word; shorter ones aren't searched for.
    What a full block finds is stored at once, so that the driver needn't hold several.
    """

    def matches(rows: DataFrame, block: dict[str, str]) -> DataFrame:
        return rows.select(F.col(key).alias("doc_id"), F.explode(items_found(F.col(text), block)).alias("m")).select("doc_id", "m.*")

    out = None
    for block in item_blocks(items, item_text):
        part = matches(documents, block)
        if len(block) == ITEMS_AT_ONCE:
            part = stage(part, "benchmark-matches")
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = matches(documents.limit(0), {})
    names = items.select(digest(item_text).alias("item"), F.col(item_key).alias("item_id"))
    return out.join(names, "item").select("doc_id", "item_id", "edits", "words", "word")


def without_items(documents: DataFrame, text: str, items: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """The documents that have no passage of any item; the others are left out whole."""
    stored = None
    for block in item_blocks(items, item_text):
        marked = documents.withColumn("_found", items_found(F.col(text), block))
        documents = marked.where(F.size("_found") == 0).drop("_found")
        if len(block) == ITEMS_AT_ONCE:
            former, stored = stored, stage(documents, "clean-documents")
            documents = stored
            if former is not None:
                discard(former)
    return documents
