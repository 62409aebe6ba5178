"""Operators that compare documents with one another or with other tables."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import documents, prose, unspaced
from tripmart.llm import decontamination, packing, repeated_passages, similarity_join, web_archives
from tripmart.llm.components import connected_components
from pyspark.sql import functions as F


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(4)
    base = [prose(i, 80).split() for i in range(6)]
    texts = [None, "", "one", "one", " one "]
    for words in base:
        for _ in range(25):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(words))] = "new" + str(rng.random())
            texts.append(" ".join(changed))
    rows = {r.doc_id: r for r in similarity_join.similar_documents(documents(spark, texts), "doc_id", "text").collect()}
    distinct = list(dict.fromkeys(t for t in texts if t))
    sets = {t: shingles(t) for t in distinct}
    alike = lambda a, b: 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])
    links = {t: sum(alike(t, u) for u in distinct if u != t) for t in distinct}
    assert len(rows) == len(texts)
    missed = sum(links[t] - rows[i].links for i, t in enumerate(texts) if t)
    assert 0 <= missed <= 0.01 * sum(links[t] for t in texts if t)
    assert all(rows[i].links <= links[t] for i, t in enumerate(texts) if t)
    assert [rows[i].class_id for i in range(5)] == [0, 1, 2, 2, 2]
    assert sum(r.first for r in rows.values()) == len({r.class_id for r in rows.values()})


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 7)
    monkeypatch.setattr(similarity_join, "SMALL_BUCKET", 5)
    words = prose(5, 200).split()
    texts = [" ".join(words[:i] + [f"w{i}"] + words[i + 1 :]) for i in range(40)]
    rows = similarity_join.similar_documents(documents(spark, texts), "doc_id", "text").collect()
    assert {(r.class_id, r.links) for r in rows} == {(0, 39)}


@pytest.mark.parametrize("first", ["\u4e00", "\u0e01"])
def test_near_copies_without_spaces_are_linked(spark, first):
    text = unspaced(1, 300, first)
    texts = [text, text[:100] + "x" + text[101:], unspaced(2, 300, first), text[:40]]
    found = similarity_join.similar_documents(documents(spark, texts), "doc_id", "text").collect()
    assert {r.doc_id: (r.class_id, r.links) for r in found} == {0: (0, 1), 1: (0, 1), 2: (2, 0), 3: (3, 0)}


def test_similar_documents_of_an_empty_table(spark):
    assert similarity_join.similar_documents(documents(spark, []), "doc_id", "text").collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found if r.node != r.root} == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}


def test_benchmark_passages_with_edits(spark):
    items = spark.createDataFrame([(7, prose(70, 30)), (8, prose(80, 20)), (9, "too short"), (10, None)], "item_id int, text string")
    words = prose(70, 30).split()
    edited = [*words[:10], "other", *words[11:20], "more", *words[20:25], *words[26:]]
    texts = [prose(1, 50), f"{prose(2, 9)}\n{' '.join(edited)} {prose(3, 9)}", prose(80, 20).upper(), None, "", "too short", " ".join(words[:12])]
    rows = documents(spark, texts)
    found = decontamination.contaminated(rows, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 7, 3), (2, 8, 0)}
    clean = decontamination.without_items(rows, "text", items, "item_id", "text")
    assert clean.columns == rows.columns and {r.doc_id for r in clean.collect()} == {0, 3, 4, 5, 6}
    assert decontamination.contaminated(rows, "doc_id", "text", items.limit(0), "item_id", "text").collect() == []


def test_short_items_and_items_without_spaces(spark):
    short, east, south = prose(90, 6), unspaced(3, 40), unspaced(4, 40, "\u0e01")
    items = spark.createDataFrame([(1, short), (2, east), (3, south), (4, prose(91, 4))], "item_id int, text string")
    changed = east[:15] + "xy" + east[17:]
    almost = short.split()[:5] + ["other"]
    texts = [f"{prose(1, 30)} {short} {prose(2, 30)}", unspaced(5, 90) + changed + unspaced(6, 90), f"abc{south}abc", " ".join(almost), prose(91, 4), unspaced(7, 200)]
    found = decontamination.contaminated(documents(spark, texts), "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 2), (2, 3)}


def test_word_counts_of_items_match_the_pattern(spark):
    texts = [prose(1, 9), unspaced(1, 30), unspaced(2, 30, "\u0e01"), "a\u4e00b c\u0e01\u0e02d\u00e9 \uac00\uac01 \U00020000", "", "\u4e00"]
    counts = documents(spark, texts).select(F.size(F.regexp_extract_all("text", F.lit(decontamination.WORD), F.lit(0)))).collect()
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    assert [r[0] for r in counts] == [len(decontamination.word_symbols(d, np.array([0, len(d)]))[0]) for d in data]
    joined = np.concatenate(data)
    starts = np.cumsum([0] + [len(d) for d in data])
    assert np.diff(decontamination.word_symbols(joined, starts)[1]).tolist() == [r[0] for r in counts]


def test_repetitive_benchmarks_are_searched_in_small_blocks(spark, monkeypatch):
    sizes, probes_of = [], decontamination.probes_of
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    monkeypatch.setattr(decontamination, "probes_of", lambda items: sizes.append(len(items)) or probes_of(items))
    rows = [(i, prose(70, 20)) for i in range(9)] + [(20 + i, None) for i in range(9)] + [(40 + i, prose(80 + i, 20)) for i in range(4)]
    rows += [(60, "too short"), (None, prose(83, 20))]
    items = spark.createDataFrame(rows, "item_id int, text string")
    texts = documents(spark, [prose(70, 20), prose(1, 50), prose(83, 20), None, prose(80, 20)])
    found = decontamination.contaminated(texts, "doc_id", "text", items, "item_id", "text").collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted([(0, i) for i in range(9)] + [(2, 43), (2, None), (4, 40)], key=str)
    assert {r.doc_id for r in decontamination.without_items(texts, "text", items, "item_id", "text").collect()} == {1, 3}
    assert max(sizes) <= 2 and sum(sizes) == 10


def test_best_fit_places_every_piece_once():
    rng = random.Random(6)
    for length in (10, 64):
        counts = {size: rng.randrange(40) for size in range(1, length + 1)}
        used = {}
        for size, first, end, each, sequence, offset in packing.best_fit(counts, length):
            for rank in range(first, end):
                place = rank - first
                used.setdefault(sequence + place // each, []).append((offset + place % each * size, size, rank))
        assert sum(map(len, used.values())) == sum(counts.values())
        for pieces in used.values():
            at = 0
            for offset, size, _ in sorted(pieces):
                assert offset == at
                at += size
            assert at <= length
        gaps = []  # plain best-fit, one piece at a time
        for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
            gap = min((g for g in gaps if g >= size), default=None)
            if gap is not None:
                gaps.remove(gap)
            gaps.append((length if gap is None else gap) - size)
        assert len(used) == len(gaps)


def test_pieces_are_cut_from_the_end():
    assert [p[:3] for p in packing.cut(b"\0" * 4 * 5, 2)] == [(0, 0, 1), (1, 1, 2), (2, 3, 2)]
    assert [p[:3] for p in packing.cut(b"\0" * 4 * 4, 2)] == [(0, 0, 2), (1, 2, 2)]


def test_pieces_leave_a_few_documents_at_a_time():
    class Letters:
        def encode(self, texts):
            return [np.array([ord(c) for c in text], "<u4").tobytes() for text in texts]

    texts = [None if i % 50 == 7 else "abcdefg"[: i % 8] for i in range(300)]
    batch = pa.RecordBatch.from_pydict({"row": range(300), "doc_id": [f"d{i}" for i in range(300)], "text": texts})
    parts = list(packing.cut_documents(batch, Letters(), 3))
    assert max(len(set(part["row"].to_pylist())) for part in parts) <= packing.DOCUMENTS_TOGETHER < 300
    joined = {}
    for piece in pa.Table.from_batches(parts).to_pylist():
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        before = joined.setdefault((piece["row"], piece["doc_id"]), [])
        assert piece["start"] == len(before) and piece["length"] == len(ids) <= 3
        before += ids
    assert joined == {(i, f"d{i}"): [*map(ord, text or ""), 0] for i, text in enumerate(texts)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary's files")
def test_ids_are_those_of_the_vocabulary():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    # Made-up texts with the vocabulary's added token.
    texts = ["<|endoftext|>", "one  <|endoftext|>  two\n<|endoftext|><|endoftext|>three", "a <|endoftext|> b", "x<|endoftext|", prose(1, 50), ""]
    plain = tokenizers.Tokenizer.from_file(f"{path}.json")
    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordTokenizer(f"{path}.tiktoken").encode(texts)]
    assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def left_after_removal(texts):
    """Plain form of the rule: windows of 50 bytes that start in an earlier text."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        out.append((len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()))
    return out


@pytest.mark.parametrize("together", [1000, 2, 0])
def test_repeated_passages_match_the_plain_rule(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "PHRASES_TOGETHER", together)
    passage, rng = prose(11, 20), random.Random(8)
    texts = [prose(1, 60), None, "", prose(1, 60), "é" * 49, "é" * 80, "é" * 70, "a" * 300 + passage]
    texts += [f"{prose(20 + i, 15)} {passage[: rng.randint(30, len(passage))]} {prose(50 + i, 15)}{passage[rng.randint(0, 60):]}" for i in range(30)]
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts), "doc_id", "text").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == left_after_removal(texts)


def test_repeated_rows_and_missing_numbers_keep_their_text(spark):
    text = prose(3, 40)
    rows = spark.createDataFrame([(5, text), (5, text), (None, text), (6, text)], "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(rows, "doc_id", "text").collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("5", 0), ("5", 0), ("6", len(text)), ("None", 0)]
    assert repeated_passages.remove_repeated_passages(rows.limit(0), "doc_id", "text").collect() == []


def arc(version, pages):
    """A made-up archive of (page, payload)."""
    names = {"1": "URL IP-address Archive-date Content-type Archive-length", "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    more = b"" if version == "1" else b"200 - - 0 a.arc "
    about = f"{version} 0 Tests\n{names[version]}\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain " + more + str(len(about)).encode() + b"\n" + about + b"\n"
    for page, payload in pages:
        block = f"HTTP/1.1 200 OK\r\nPage: {page}\r\n\r\n".encode() + payload
        out += f"http://a.example/{page} 192.0.2.1 20200102030405 text/html ".encode() + more + str(len(block)).encode() + b"\n" + block + b"\n"
    return out


def test_archives_come_back_with_revisits(spark):
    same, odd = b"<p>same</p>" * 100, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n" + "é".encode()
    first, second = [(1, same), (2, b""), (3, odd)], [(4, same), (5, b"small"), (6, b"small"), (7, same)]
    files = spark.createDataFrame([("x.arc", arc("1", first)), ("y.arc", arc("2", second))], "path string, content binary")
    found = {r.page_id: tuple(r)[1:] for r in web_archives.page_records(files, "Page").collect()}
    digest = {page: hashlib.sha1(data).hexdigest() for page, data in first + second}
    expected = {page: (len(data), digest[page], "response", None) for page, data in first + second}
    expected |= {page: (len(same), digest[page], "revisit", 7) for page in (1, 4)}
    assert found == expected
    heads = web_archives.convert(files, web_archives.head_field("Page").cast("long"))
    assert heads.select(F.count_distinct("record_id")).first()[0] == 7
