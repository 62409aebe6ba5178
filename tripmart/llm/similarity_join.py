"""Finds all pairs of similar documents by the chosen-path join on word shingles.

A document is the set of its five-word shingles; two documents are linked when
their sets' Jaccard similarity is at least 0.8. Sets with a sampled shingle in
common share a path. Paths that many sets share are split by the next sampled
shingle, small ones are compared pair by pair. One run finds a pair with a
known probability, so runs are repeated until the wanted recall.

A bucket is compared twice. First by sketches, a byte for each sampled shingle,
which leaves groups of members that may be similar; the same group found in
several buckets is one. Only these members' whole sets are then sent to be
compared exactly, once for each group.

Documents with equal sets are one node of the graph, so copies cost nothing. A
group reports how many links each member has and which members hang together,
never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.shingles import shingle_hashes
from tripmart.llm.staging import discard, stage
from tripmart.llm.utf8 import text_bytes

SIMILARITY = 0.8
RECALL = 0.99
# Sampled shingles on a whole path.
DEPTH = 4
# Buckets up to this size are compared at once, larger ones are split while the path goes on.
SMALL_BUCKET = 100
# Buckets at the end of their path are compared in blocks of about this many members.
BLOCK = 800
# The table of bits that tells which sets a comparison needs: at most this many rows of 4 KB, 16 MB in all.
BIT_ROWS = 4096
BITS_PER_ROW = 32768
SETS = "struct<shingles:array<int>,sampled:array<int>,sketch:binary,set_hash:long,second_hash:long>"
GROUPS = "group long, node long"
LINKS = "node long, root long, links long"


def runs_for(recall: float) -> int:
    """Runs after which a pair that is just similar enough was together at some path's end with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - SIMILARITY**DEPTH))


def equal_bytes_for(samples: int) -> float:
    """Equal bytes of two sketches that a pair just similar enough misses in about one case of 10,000: four deviations below the mean."""
    return samples * SIMILARITY - 4 * math.sqrt(samples * SIMILARITY * (1 - SIMILARITY))


def sets_of(text: Column, samples: int) -> Column:
    """Each text's shingle set, its sampled shingles (the least by as many hash functions) and two hashes of the whole set."""

    @F.arrow_udf(SETS)
    def build(column: pa.Array) -> pa.Array:
        data, starts = text_bytes(column)
        factors = np.random.default_rng(17).integers(1 << 62, size=samples).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        parts: list[list] = [[], [], [], [], []]
        for low in range(0, len(column), 256):
            at = starts[low : low + 257]
            hashes, begins = shingle_hashes(data[at[0] : at[-1]], at - at[0])
            for a, b in zip(begins[:-1], begins[1:]):
                own = np.unique(hashes[a:b])
                least = [int((own * f >> np.uint64(32)).min()) for f in factors] if len(own) else []
                parts[0].append(np.unique((own >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                parts[1].append(np.array(least, np.uint32).view(np.int32))
                parts[2].append(np.array(least, np.uint32).astype(np.uint8).tobytes())
                parts[3].append(own.sum(dtype=np.uint64).view(np.int64))
                parts[4].append((own * own).sum(dtype=np.uint64).view(np.int64))
        kinds = [pa.list_(pa.int32())] * 2 + [pa.binary()] + [pa.int64()] * 2
        return pa.StructArray.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds)], ["shingles", "sampled", "sketch", "set_hash", "second_hash"])

    return build.asNondeterministic()(text)


def split_into_buckets(nodes: DataFrame, runs: int) -> DataFrame:
    """Members of all buckets to compare: ``bucket``, ``size`` and ``node``."""
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    rows = nodes.select("node", "sampled", run).select("node", "run", F.slice("sampled", F.col("run") * DEPTH + 1, DEPTH).alias("path"))
    ended, tables = None, []
    for depth in range(1, DEPTH + 1):
        rows = rows.withColumn("bucket", F.xxhash64("run", F.slice("path", 1, depth)))
        sizes = rows.groupBy(F.col("bucket").alias("_bucket")).agg(F.count("*").alias("size")).where("size > 1")
        shared = stage(rows.join(sizes, F.col("bucket") == F.col("_bucket")).drop("_bucket"), "buckets")
        tables.append(shared)
        done = shared if depth == DEPTH else shared.where(F.col("size") <= SMALL_BUCKET)
        done = done.select("bucket", "size", "node")
        ended = done if ended is None else ended.unionByName(done)
        rows = shared.where(F.col("size") > SMALL_BUCKET).select("node", "run", "path")
    members = stage(ended, "members")
    discard(*tables)
    return members


def likely_groups(nodes: DataFrame, members: DataFrame, samples: int) -> DataFrame:
    """Members of one bucket whose sketches make them likely to be similar, directly or through others: ``group`` and ``node``.

    A large bucket is compared in pairs of blocks. The number of a group is a
    hash of its members, so a group found again is the same. Should two groups
    ever get one number they are compared as one, which loses no link.
    """
    enough = equal_bytes_for(samples)

    def find(table: pa.Table) -> pa.Table:
        order = np.argsort(table["node"].to_numpy())
        nodes, blocks = (table[c].to_numpy()[order] for c in ("node", "block"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(nodes), samples)[order]
        equal = np.zeros((len(nodes), len(nodes)), np.uint16)
        for column in sketches.T:
            equal += column[:, None] == column[None, :]
        likely = equal >= enough
        if table["left"][0] != table["right"][0]:
            likely &= blocks[:, None] != blocks[None, :]
        np.fill_diagonal(likely, False)
        roots = roots_of(likely)
        names, members = [], []
        for root in np.unique(roots[likely.any(1)]):
            group = nodes[roots == root]
            name = int.from_bytes(hashlib.blake2b(group.tobytes(), digest_size=8).digest(), "little", signed=True)
            names.append(np.full(len(group), name))
            members.append(group)
        empty = np.zeros(0, np.int64)
        return pa.table({"group": np.concatenate([empty, *names]), "node": np.concatenate([empty, *members])})

    number = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = members.withColumn("block", F.pmod(F.xxhash64("node"), number).cast("int"))
    other = F.explode(F.sequence(F.lit(0), number - 1)).alias("other")
    paired = placed.join(nodes.select("node", "sketch"), "node").select("bucket", "node", "sketch", "block", other)
    paired = paired.select("bucket", "node", "sketch", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    return paired.groupBy("bucket", "left", "right").applyInArrow(find, GROUPS).distinct()


def roots_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it hangs together with."""
    roots = np.arange(len(linked))
    while True:  # the smallest place around, until nothing changes
        least = np.minimum(roots, np.where(linked, roots[None, :], len(linked)).min(1, initial=len(linked)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def compare(table: pa.Table) -> pa.Table:
    """Links among one group's members. A pair that also meets in a group with a smaller number is left to that one."""
    group = table["group"][0].as_py()
    nodes, weights = (table[c].to_numpy() for c in ("node", "texts"))
    sets = table["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    owner = np.repeat(np.arange(len(nodes)), sizes)
    together = np.zeros((len(nodes), len(nodes)), np.float32)
    for columns in incidence(owner, sets.flatten().to_numpy(), len(nodes)):
        together += columns @ columns.T
    linked = together >= SIMILARITY * (sizes[:, None] + sizes[None, :] - together) - 1e-4
    np.fill_diagonal(linked, False)
    others = table["groups"].combine_chunks()
    values, counts = others.flatten().to_numpy(), np.diff(others.offsets.to_numpy())
    before = values < group
    for columns in incidence(np.repeat(np.arange(len(nodes)), counts)[before], values[before], len(nodes)):
        linked &= columns @ columns.T == 0
    links = linked @ weights
    some = links > 0
    return pa.table({"node": nodes[some], "root": nodes[roots_of(linked)[some]], "links": links[some].astype(np.int64)})


def incidence(owner: np.ndarray, values: np.ndarray, rows: int):
    """Which row has which value, as blocks of columns; values of one row alone are left out."""
    names, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    place = np.cumsum(counts > 1) - 1
    shared = counts[column] > 1
    owner, column = owner[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int((counts > 1).sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((rows, 4096), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        yield block


def links_between(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """For each node and group its number of links there and the smallest member that it hangs together with."""
    groups = members.groupBy("node").agg(F.collect_set("group").alias("groups"))  # a few for each run and block
    sets = nodes.join(groups, "node")
    return sets.withColumn("group", F.explode("groups")).groupBy("group").applyInArrow(compare, LINKS)


def likely_among(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Drops most rows whose key isn't wanted, and none that is, before a join sends them anywhere."""
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BIT_ROWS * BITS_PER_ROW))
    split = lambda column: (F.floor(place(column) / BITS_PER_ROW), place(column) % BITS_PER_ROW)
    part, bit = split(wanted_key)
    table = wanted.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    part, bit = split(key)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(table), part == F.col("_part")).where(marked).drop("_part", "_bits")


def similar_documents(documents: DataFrame, key: str, text: str, recall: float = RECALL) -> DataFrame:
    """Every document with its class and its number of links.

    ``class_id`` is the smallest key among the documents that links join,
    directly or through others, and ``first`` marks one document of each class.
    ``links`` counts the other different texts that are similar enough.
    Documents without words have no links; each is its own class.
    """
    runs = runs_for(recall)
    sets = stage(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), sets_of(F.col(text), runs * DEPTH).alias("s"))
        .select("row", "doc_id", "text_hash", "s.*"), "shingle-sets",
    )
    same = ["set_hash", "second_hash"]
    some = sets.where(F.size("shingles") > 0)
    texts = some.groupBy(*same, "text_hash").agg(F.min("row").alias("row")).groupBy(*same).agg(F.min("row").alias("node"), F.count("*").alias("texts"))
    texts = stage(texts, "nodes")
    nodes = some.select("row", "sampled", "sketch").join(texts.select("node"), F.col("row") == F.col("node")).drop("row")
    members = split_into_buckets(nodes.select("node", "sampled"), runs)
    groups = stage(likely_groups(nodes, members, runs * DEPTH), "likely-groups")
    discard(members)
    compared = likely_among(some.select("row", "shingles"), "row", groups, "node").join(texts.select("node", "texts"), F.col("row") == F.col("node"))
    links = stage(links_between(compared.drop("row"), groups), "links")
    discard(groups)
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    classes = texts.join(counted, F.col("node") == F.col("linked"), "left").join(roots.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
    classes = classes.select(*[F.col(c).alias(f"_{c}") for c in same], F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("texts") - 1).alias("links"))
    fits = F.col("set_hash").eqNullSafe(F.col("_set_hash")) & F.col("second_hash").eqNullSafe(F.col("_second_hash")) & (F.size("shingles") > 0)
    known = sets.withColumn("shingles", F.slice("shingles", 1, 1)).join(classes, fits, "left").select(
        "row", "doc_id", F.coalesce("root", "row").alias("root"), F.coalesce("links", F.lit(0)).alias("links")
    )
    known = stage(known, "classes")
    discard(sets, texts, links)
    names = known.groupBy(F.col("root").alias("_root")).agg(F.min("doc_id").alias("class_id"))
    return known.join(names, F.col("root") == F.col("_root")).select("row", "doc_id", "class_id", "links", (F.col("row") == F.col("root")).alias("first"))
