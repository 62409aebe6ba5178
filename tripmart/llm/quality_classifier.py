"""Text quality by a small convolutional network over raw bytes.

A text is cut into overlapping chunks that cover it from the first byte to the
last. Learned filters slide over the byte embeddings of each chunk, and each
filter keeps its strongest response (max pooling). The mean and the maximum of
these responses over all chunks feed one logistic unit. Training and scoring
are plain numpy; only the training sample reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.sampling import sample_by_label
from tripmart.llm.utf8 import text_bytes

EMBEDDING = 8
FILTERS = 16
# Bytes seen by a filter, and bytes between two places of a filter.
WIDTH = 8
STEP = 2
# Filter places in a chunk; neighbouring chunks share the bytes that a filter at their border needs.
PLACES = 128
CHUNK_BYTES = (PLACES - 1) * STEP + WIDTH
CHUNKS_AT_ONCE = 256
PADDING = 256


@dataclass
class QualityModel:
    embedding: np.ndarray  # (257, EMBEDDING); the last row is padding
    filters: np.ndarray  # (WIDTH * EMBEDDING, FILTERS)
    offsets: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (2 * FILTERS,)
    bias: float


def chunks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts as rows of bytes, padded at the end of a text, and the first chunk of each text; an empty text has one chunk."""
    lengths = np.diff(starts)
    counts = np.maximum(1, -(-(lengths - (WIDTH - STEP)) // (PLACES * STEP)))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), counts)
    begin = starts[owner] + (np.arange(first[-1]) - first[owner]) * PLACES * STEP
    padded = np.concatenate([data.astype(np.uint16), np.full(CHUNK_BYTES, PADDING, np.uint16)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[begin]
    short = np.flatnonzero(begin + CHUNK_BYTES > starts[owner + 1])
    rows[short] = np.where(np.arange(CHUNK_BYTES) < (starts[owner[short] + 1] - begin[short])[:, None], rows[short], PADDING)
    return rows, first


def windows(model: QualityModel, rows: np.ndarray) -> np.ndarray:
    """The embedded bytes below each filter place: (chunks, PLACES, WIDTH * EMBEDDING)."""
    embedded = model.embedding[rows].reshape(len(rows), -1)
    return np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, :: STEP * EMBEDDING]


def pooled(model: QualityModel, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of each filter in each chunk, not below zero, and the place where it is."""
    best = np.empty((len(rows), FILTERS), np.float32)
    places = np.empty((len(rows), FILTERS), np.int64)
    for i in range(0, len(rows), CHUNKS_AT_ONCE):
        seen = np.ascontiguousarray(windows(model, rows[i : i + CHUNKS_AT_ONCE]))
        response = (seen.reshape(-1, WIDTH * EMBEDDING) @ model.filters).reshape(len(seen), PLACES, FILTERS)
        best[i : i + len(seen)] = response.max(1)
        places[i : i + len(seen)] = response.argmax(1)
    return np.maximum(best + model.offsets, 0), places


def combined(best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and maximum over each text's chunks."""
    sums = np.add.reduceat(best, first[:-1]) / np.diff(first)[:, None]
    return np.concatenate([sums, np.maximum.reduceat(best, first[:-1])], 1)


def score(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Probability of good quality for each text of the column; null counts as empty text."""
    data, starts = text_bytes(column)
    out = np.empty(len(column))
    low = 0
    while low < len(column):  # texts of some 4 MB at once, whole texts always
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + (4 << 20), "right")) - 1)
        rows, first = chunks(data[starts[low] : starts[high]], starts[low : high + 1] - starts[low])
        out[low:high] = combined(pooled(model, rows)[0], first) @ model.weights + model.bias
        low = high
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(texts: list[str], good: np.ndarray, prior: float, epochs: int = 18, batch: int = 48, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Trains the network with Adam on log loss, weighing both classes alike, then moves the bias to the share of good texts (``prior``)."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.concatenate([rng.normal(0, 0.5, (256, EMBEDDING)), np.zeros((1, EMBEDDING))]).astype(np.float32),
        rng.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32), 0.0,
    )
    share = good.mean() if len(good) else 0.5
    if not 0 < share < 1:  # nothing to tell apart
        model.weights[:] = 0
        model.bias = float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
        return model
    weight = np.where(good, 0.5 / share, 0.5 / (1 - share))
    moments = {name: [0.0, 0.0] for name in ("embedding", "filters", "offsets", "weights", "bias")}
    data, starts = text_bytes(pa.array(texts, pa.string()))
    whole, begin = chunks(data, starts)
    step = 0
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs) + 1e-4
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            step += 1
            chosen = order[i : i + batch]
            sizes = begin[chosen + 1] - begin[chosen]
            first = np.concatenate([[0], np.cumsum(sizes)])
            rows = whole[np.repeat(begin[chosen] - first[:-1], sizes) + np.arange(first[-1])]
            best, places = pooled(model, rows)
            inputs = combined(best, first)
            error = (1 / (1 + np.exp(-np.clip(inputs @ model.weights + model.bias, -30, 30))) - good[chosen]) * weight[chosen] / len(chosen)
            for name, slope in gradients(model, rows, first, best, places, inputs, error).items():
                slow, fast = moments[name]
                slow, fast = moments[name] = [0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope**2]
                change = pace * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
                setattr(model, name, (getattr(model, name) - change).astype(np.float32) if name != "bias" else model.bias - float(change))
    # Both classes weighed the same while training.
    model.bias += float(np.log(prior / (1 - prior)))
    return model


def gradients(model, rows, first, best, places, inputs, error) -> dict:
    """Slopes of the loss; only the place that won the pooling passes one on."""
    each = error[:, None] * model.weights[None, :]
    owner = np.repeat(np.arange(len(error)), np.diff(first))
    slope = (each[:, :FILTERS] / np.diff(first)[:, None])[owner]
    top = best == inputs[:, FILTERS:][owner]
    slope = np.where(best > 0, slope + np.where(top, each[:, FILTERS:][owner], 0), 0).astype(np.float32)
    chunk = np.arange(len(rows))[:, None, None]
    below = rows[chunk, places[:, :, None] * STEP + np.arange(WIDTH)]  # (chunks, FILTERS, WIDTH)
    embedded = model.embedding[below].reshape(len(rows), FILTERS, -1)
    back = (slope[:, :, None] * model.filters.T[None]).reshape(-1, EMBEDDING)
    flat = below.reshape(-1)
    table = np.stack([np.bincount(flat, back[:, k], 257) for k in range(EMBEDDING)], 1)
    table[PADDING] = 0
    return {"embedding": table, "filters": np.einsum("cf,cfw->wf", slope, embedded), "offsets": slope.sum(0), "weights": inputs.T @ error, "bias": float(error.sum())}


def train_quality_model(documents: DataFrame, labels: DataFrame, text: str, key: str, label: str, per_class: int = 1000) -> QualityModel:
    """Trains on about ``per_class`` labelled documents of each class (1 is good, 0 is bad), drawn from all labelled ones."""
    drawn, counts = sample_by_label(labels.where(F.col(label).isin(0, 1)).select(key, label).distinct(), label, key, per_class)
    wanted = drawn.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    # At most a few thousand keys and labels: the limit of the draw bounds what is broadcast.
    sample = documents.select(key, text).join(F.broadcast(wanted), F.col(key) == F.col("_key"))
    rows = sorted(sample.select(F.xxhash64(F.col(key).cast("string")), "_label", F.coalesce(text, F.lit(""))).collect())
    total = sum(counts.values())
    prior = (counts.get(1, 0) + 1) / (total + 2)
    texts, good = [r[2] for r in rows], [r[1] == 1 for r in rows]
    return fit(texts + excerpts(texts), np.array(good * 2, bool), prior)


def excerpts(texts: list[str], seed: int = 11) -> list[str]:
    """One short excerpt of each text, so that short texts are known to come in both classes."""
    rng = np.random.default_rng(seed)
    sizes = rng.integers(3, 300, len(texts))
    begins = (rng.random(len(texts)) * [max(1, len(t) - n) for t, n in zip(texts, sizes)]).astype(int)
    return [t[b : b + n] for t, b, n in zip(texts, begins, sizes)]


def quality_of(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality."""

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        return pa.array(score(model, column), pa.float64())

    return rate.asNondeterministic()(text)
