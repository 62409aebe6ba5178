"""Made-up texts for the corpus tests."""

import random

SYLLABLES = {"xx": "ta re mo li ka no su vi".split(), "yy": "schu berg zwo fel krau mint pof".split()}


def prose(seed, words, language="xx"):
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def unspaced(seed, characters, first="\u4e00"):
    """Made-up text of a script that puts no spaces between words, with a few marks."""
    rng = random.Random(seed)
    return "".join("\u3002" if rng.random() < 0.05 else chr(ord(first) + rng.randrange(40)) for _ in range(characters))


def documents(spark, texts, first=0):
    """Rows of (doc_id, text) and two columns whose names operators use themselves."""
    rows = [(first + i, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, links int")
