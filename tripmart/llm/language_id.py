"""Language identification with string kernels.

Two texts are alike by the share of byte n-grams (one to three bytes, ASCII
letters in lower case) that occur in both; how often a gram occurs doesn't
count. A kernel ridge regression for each language, one against the rest, is
fitted on a Nystroem approximation: every text is compared only with a few
hundred landmark texts. As that comparison is linear in the grams, the fitted
weights fold into one table (gram, language), and a batch of texts is scored by
one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.sampling import sample_by_label
from tripmart.llm.utf8 import text_bytes

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
RESULT = "struct<lang:string,score:double>"

LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True

TRIPLE_BITS = 17
GRAM_CODES = 256 + 65536 + (1 << TRIPLE_BITS)
# Texts scored by one matrix product.
ROWS_AT_ONCE = 64


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray  # gram code -> row of weights; the last row stands for unknown grams
    weights: np.ndarray  # (grams + 1, languages)


def gram_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the grams that start at each byte, for one, two and three bytes; triples are hashed."""
    one = LOWER[data]
    two = (one[:-1] << 8) | one[1:]
    three = (((two[:-1] << 8) | one[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIPLE_BITS)
    return one, two + np.uint32(256), three + np.uint32(256 + 65536)


def presence(columns: np.ndarray, width: int, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row for each text with 1 at the grams that it has."""
    out = np.zeros((len(starts) - 1, width), np.float32)
    if len(data) < 3:
        data = np.concatenate([data, np.zeros(3, np.uint8)])
    for size, codes in enumerate(gram_codes(data), 1):
        places = columns[codes]
        for i in range(len(starts) - 1):
            out[i, places[starts[i] : max(starts[i], starts[i + 1] - size + 1)]] = 1
    out[:, -1] = 0
    return out


def fit(texts: list[str], languages: list[str], landmarks_per_language: int = 60, ridge: float = 1e-3) -> LanguageModel:
    """Fits the regressions on labelled texts; the first texts of each language serve as landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(GRAM_CODES, np.int32), np.zeros((1, 0), np.float32))
    data, starts = text_bytes(pa.array(texts, pa.string()))
    labels = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(labels == k)[:landmarks_per_language] for k in range(len(names))])
    known = np.zeros(GRAM_CODES, bool)
    for i in chosen:
        own = data[starts[i] : starts[i + 1]]
        if len(own) >= 3:
            for codes in gram_codes(own):
                known[codes] = True
    columns = np.full(GRAM_CODES, known.sum(), np.int32)
    columns[known] = np.arange(known.sum())
    width = int(known.sum()) + 1

    def features(rows) -> np.ndarray:
        found = np.concatenate([presence(columns, width, data[starts[i] : starts[i + 1]], np.array([0, starts[i + 1] - starts[i]])) for i in rows])
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    marks = features(chosen)
    among = (marks @ marks.T).astype(np.float64)
    likeness = np.concatenate([features(range(i, min(i + 256, len(texts)))) @ marks.T for i in range(0, len(texts), 256)]).astype(np.float64)
    wanted = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (1 / np.bincount(labels))[labels][:, None]
    left = likeness.T @ (likeness * balance) + ridge * among + 1e-9 * np.eye(len(chosen))
    solved = np.linalg.lstsq(left, likeness.T @ (wanted * balance), rcond=None)[0]
    return LanguageModel(names, columns, (marks.T @ solved).astype(np.float32))


def lettered(text: np.ndarray) -> bool:
    """Whether the bytes of a text have a letter of any script."""
    return bool(ASCII_LETTER[text[:4096]].any() or LETTER.search(text.tobytes().decode("utf-8", "replace")))


def predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; texts without a letter, and null, are undetermined with score 0."""
    data, starts = text_bytes(column)
    found: list[str] = []
    scores = np.zeros(len(column))
    for first in range(0, len(column), ROWS_AT_ONCE):
        at = starts[first : first + ROWS_AT_ONCE + 1]
        own = data[at[0] : at[-1]]
        grams = presence(model.columns, len(model.weights), own, at - at[0])
        values = (grams @ model.weights) / np.sqrt(np.maximum(grams.sum(1, keepdims=True), 1))
        for i in range(len(at) - 1):
            text = own[at[i] - at[0] : at[i + 1] - at[0]]
            if not model.languages or not lettered(text):
                found.append(UNDETERMINED)
                continue
            best = int(values[i].argmax())
            found.append(model.languages[best])
            scores[first + i] = min(1.0, max(0.0, (float(values[i, best]) + 1) / 2))
    return found, scores


def train_language_model(rows: DataFrame, text: str, language: str, key: str, per_language: int = 500) -> LanguageModel:
    """Fits a model on about ``per_language`` rows of each language, drawn from all rows that have one."""
    sample, _ = sample_by_label(rows.where(F.col(text).isNotNull()).select(key, text, language), language, key, per_language)
    drawn = sorted(sample.select(F.xxhash64(F.col(key).cast("string")), language, text).collect())
    return fit([r[2] for r in drawn], [r[1] for r in drawn])


def language_of(model: LanguageModel, text: Column) -> Column:
    """The language and score of a text column, as a struct."""
    shared = model

    @F.arrow_udf(RESULT)
    def identify(column: pa.Array) -> pa.Array:
        names, scores = predict(shared, column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify.asNondeterministic()(text)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, as ``language_of`` asks for; null has none."""

    @F.arrow_udf("boolean")
    def check(column: pa.Array) -> pa.Array:
        data, starts = text_bytes(column)
        return pa.array([lettered(data[starts[i] : starts[i + 1]]) for i in range(len(column))], pa.bool_())

    return check(text)
