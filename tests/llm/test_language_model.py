"""Language model scores: exact counts of words against a plain count, and pairs against their rounded counts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import prose
from tripmart.llm import language_model
from tripmart.llm.language_model import PRIOR, build_filter, least_count, levels, read_filter, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.fixture(params=[4_000_000, 700])
def slices(request, monkeypatch):
    """One slice of the model, then many."""
    monkeypatch.setattr(language_model, "TOKENS_PER_SLICE", request.param)


def test_scores_match_plain_counts(spark, slices):
    texts = [prose(i % 70, 5 + i % 40) for i in range(150)] + [None, "", " \n", "Ta TA ta", "É é", "neverseen word", "ta " * 40_000]
    rows = [(i if i != 9 else None, t, 1, "w") for i, t in enumerate(texts)] + [(3, texts[3], 1, "w")]
    frame = spark.createDataFrame(rows, "id long, text string, chunk int, words string").repartition(3)
    found = score_texts(frame, "id", "text", F.col("id") % 7 != 2).collect()
    learned = [tokens(t) for i, t, *_ in rows if i is not None and i % 7 != 2]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t))
    total = sum(words.values())
    expected = []
    for i, text, *_ in rows:
        own = tokens(text)
        single = [(words[w] + 1) / (total + len(words) + 1) for w in own]
        joint = [(float(least_count(levels(np.array([pairs[p]])))[0]) + PRIOR * s) / (words[p[0]] + PRIOR) for p, s in zip(zip([None, *own], own), single)]
        expected.append((-1 if i is None else i, len(own), sum(words[w] > 0 for w in own), total, sum(map(math.log10, single)), sum(map(math.log10, joint))))
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found)
    assert [r[:4] for r in got] == [r[:4] for r in sorted(expected)]
    assert np.allclose([r[4] for r in got], [r[4] for r in sorted(expected)], rtol=1e-12)
    # The filter may take a few unknown pairs for known ones.
    assert np.isclose([r[5] for r in got], [r[5] for r in sorted(expected)], rtol=1e-9).mean() > 0.8


def test_filter_never_forgets_and_seldom_invents():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 32, 60_000)).astype(np.uint64)
    known, unknown = keys[::2], keys[1::2]
    counts = rng.zipf(1.6, len(known)).clip(1, 10**9)
    filter = build_filter(known, counts)
    found = read_filter(filter, known)
    assert (found >= levels(counts)).all() and (found == levels(counts)).mean() > 0.98
    assert (read_filter(filter, unknown) > 0).mean() < 0.01
    assert len(filter) < 6 * len(known)


def test_counts_are_rounded_down_to_levels():
    counts = np.arange(0, 3000)
    lowest = least_count(levels(counts))
    assert (lowest <= counts).all() and (lowest * 1.5 >= counts).all() and lowest[:5].tolist() == [0, 1, 2, 3, 4]


def test_nothing_to_score_or_to_learn_from(spark):
    frame = spark.createDataFrame([], "id long, text string")
    assert score_texts(frame, "id", "text", F.lit(True)).collect() == []
    r = score_texts(spark.createDataFrame([(1, "a b")], "id long, text string"), "id", "text", F.lit(None).cast("boolean")).first()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, 0.0)
