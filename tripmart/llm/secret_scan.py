"""Secrets in texts, and how many owners hold each of them.

Candidates are found by pattern in every whole text. What tells a live
credential from a copied example is its spread: the hashes of all candidates
are counted over the corpus by distinct repositories and owners. A value held
by many owners is an example from documentation; a value that one owner holds
is likely live.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.staging import stage
from tripmart.llm.utf8 import text_bytes

# Kinds in the order in which spans with one start are listed. For each: the
# pattern, the group that holds the secret, the least length of that group, and
# strings of which a text must have one for the pattern to match at all.
BASE_KINDS = {
    "assign": (rb"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6, (b"=", b":")),
    "access": (rb"AKIA[A-Z0-9]+", 0, 20, (b"AKIA",)),
    # A run of 24 or more is the same as a whole run with at least 24.
    "hex": (rb"[0-9a-f]{24,}", 0, 24, ()),
}
MORE_KINDS = {
    "private_key": (rb"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1, (b"PRIVATE KEY",)),
    "web_token": (rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1, (b"eyJ",)),
    "hosting_token": (rb"gh[pousr]_[A-Za-z0-9]+", 0, 40, (b"gh",)),
    "chat_token": (rb"xox[abprs]-[A-Za-z0-9-]+", 0, 15, (b"xox",)),
}
SPANS = "array<struct<kind:string,start:int,end:int,secret:string>>"
# A value found with this many owners or more is a copied example.
EXAMPLE_OWNERS = 3


def scan(text: bytes, kinds: list) -> list[tuple]:
    """Spans of one text in order: kind, start and end in code points, and the secret itself."""
    found = []
    for rank, (kind, (pattern, group, least, hints)) in enumerate(kinds):
        if hints and not any(h in text for h in hints):
            continue
        found += [(m.start(), rank, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    if not found:
        return []
    found.sort()
    # Bytes that start a code point, counted before each place.
    counts = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(kind, int(counts[start]), int(counts[end]), secret.decode("utf-8", "replace")) for start, _, end, kind, secret in found]


def spans_of(text: Column) -> Column:
    """All spans of secrets in a text column; null texts have none."""
    kinds = {**BASE_KINDS, **MORE_KINDS}

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        compiled = [(kind, (re.compile(rule[0]), *rule[1:])) for kind, rule in kinds.items()]
        data, starts = text_bytes(column)
        rows = [scan(data[a:b].tobytes(), compiled) for a, b in zip(starts[:-1], starts[1:])]
        names = ("kind", "start", "end", "secret")
        fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.string())])
        return pa.array([[dict(zip(names, span)) for span in row] for row in rows], pa.list_(fields))

    return find.asNondeterministic()(text)


def ownership(found: DataFrame) -> DataFrame:
    """A row for each secret's hash: how many repositories and owners hold it.

    Rows are first made distinct by secret, repository and owner, which each
    task begins on its own rows, so a value copied everywhere stays cheap.
    """
    held = found.select(F.explode("spans").alias("span"), "repository", "owner").select(
        F.sha2("span.secret", 256).alias("secret_hash"), "repository", "owner"
    )
    return held.distinct().groupBy("secret_hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )


def scan_documents(documents: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    """Every document with its spans, and how many of its secrets are copied examples and how many look live.

    Null texts are empty. A missing repository or owner counts for none.
    Repeated rows stay repeated.
    """
    columns = [F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), F.col(repository).alias("repository"), F.col(owner).alias("owner")]
    found = stage(documents.select(*columns, spans_of(F.col(text)).alias("spans")), "secret-spans")
    some = found.where(F.size("spans") > 0)
    each = some.select("row", F.explode("spans.secret").alias("secret")).select("row", F.sha2("secret", 256).alias("held"))
    judged = each.join(ownership(some), F.col("held") == F.col("secret_hash")).groupBy("row").agg(
        F.count_if(F.col("owners") >= EXAMPLE_OWNERS).alias("n_examples"), F.count_if(F.col("owners") < EXAMPLE_OWNERS).alias("n_live"),
        F.max("owners").alias("most_owners"),
    )
    none = found.where(F.size("spans") == 0).withColumns({"n_examples": F.lit(0).cast("long"), "n_live": F.lit(0).cast("long"), "most_owners": F.lit(None).cast("long")})
    return some.join(judged, "row").unionByName(none).drop("row")


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
