"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from tests.llm.helpers import SYLLABLES
from tripmart.llm.collocations import collocations


def expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    inside = lambda a, b: any(b[i : i + len(a)] == a for i in range(len(b) - len(a) + 1))
    out = []
    for (lang, words), a in frequent.items():
        if any(l == lang and len(w) > len(words) and inside(words, w) and 100 * n >= 80 * a for (l, w), n in frequent.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= most:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(3)
    words = SYLLABLES["xx"] + ["New", "york", "é", "it's", " ", "A-Z"]
    fixed = ["new York city", "as far as", "no no no no no", "ta re mo li ka"]
    texts = []
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 12))]
        texts.append("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "?"]) for p in parts))
    rows = [(t, rng.choice(["xx", "yy", None, "und"]), i, "n") for i, t in enumerate(texts)] + [(None, "xx", 0, ""), ("", None, 0, ""), ("ta re " * 30_000, "zz", 0, "")]
    frame = spark.createDataFrame(rows, "text string, lang string, times long, words string").repartition(3)
    found = [tuple(r) for r in collocations(frame, "text", "lang", least=5, most=40).orderBy("lang", "rank").collect()]
    assert found == expected([r[:2] for r in rows], 5, 40)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string"), "text", "lang").collect() == []
    assert collocations(spark.createDataFrame([(None, None), (" . ", "xx")], "text string, lang string"), "text", "lang").collect() == []
