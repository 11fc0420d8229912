"""SimHash near-duplicates: groups of documents whose fingerprints differ in few bits.

A fingerprint has 64 bits. It is embedded as 32 bit counts, one for each two-bit segment. The
Manhattan distance of two such embeddings never exceeds the number of differing bits, so close
fingerprints agree on most counts. The grid join uses that: the segments are cut into
`distance + 3` blocks, of which at least three are alike for any linked pair, and a grid cell is
the counts of one choice of three blocks. Within a cell the Manhattan distance rules out most
pairs, and the rest are compared exactly.

Only distinct fingerprints are joined, and a cell yields a chain of links that connects what
belongs together, never all pairs. Cells with many fingerprints are split into chunks, and every
pair of chunks is one task's work.

Defined results: null and empty texts have fingerprint zero and link like any other; rows without
a document id get a fingerprint but no component unless an equal or close fingerprint has one;
repeated rows keep their count; an empty table gives an empty table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.tables import read, stored, without

CHUNK = 4096
_PAIRS = 0x5555555555555555


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash over word shingles: a bit is one if it is set in over half of their hashes."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    first = max(0, len(parts) - words) + 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:first].tolist()
    ends = ends[-first:].tolist()
    total, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, first, 1 << 14):
        hashes = np.array([digest(line[a:b], 42) for a, b in
                           zip(starts[k:k + (1 << 14)], ends[k:k + (1 << 14)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(total * 2 > first, bitorder="little").view("<u8")[0])


def _blocks(distance: int) -> list[int]:
    """Masks of the segments in each block."""
    parts = np.array_split(np.arange(32), distance + 3)
    return [sum(3 << (2 * int(s)) for s in part) for part in parts]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one cell reachable over steps of `distance` bits."""
    halves = np.bitwise_count(prints.view(np.uint8).reshape(-1, 8)).astype(np.int8)
    left, links = np.arange(1, len(prints)), []
    queue = [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        one = queue.pop()
        near = left[np.abs(halves[left] - halves[one]).sum(axis=1) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[one]) <= distance]
        if len(near):
            links.extend((one, int(k)) for k in near)
            queue.extend(near.tolist())
            left = np.setdiff1d(left, near, assume_unique=True)
    return links


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): enough pairs of nodes within `distance` bits to connect every group, from distinct
    (node long, print long)."""
    blocks = _blocks(distance)
    masks = [_signed(sum(choice)) for choice in combinations(blocks, 3)]
    high, low = F.shiftrightunsigned("print", 1), F.col("print")
    counts = high.bitwiseXOR(low).bitwiseAND(F.lit(_PAIRS)).bitwiseOR(
        F.shiftleft(high.bitwiseAND(low).bitwiseAND(F.lit(_PAIRS)), 1))
    cells = prints.select("node", "print", F.posexplode(F.array(
        *(counts.bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "cell"))
    sizes = cells.groupBy("choice", "cell").agg(
        F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"), F.count("*").alias("n"))
    chunked = (cells.join(sizes.where("n > 1").drop("n"), ["choice", "cell"])
               .withColumn("own", F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    groups = (chunked.groupBy("choice", "cell", F.least("own", "other").alias("low"),
                              F.greatest("own", "other").alias("high"))
              .agg(F.collect_list(F.struct("node", "print")).alias("members")))

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def connected(nodes: pd.Series, prints: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": int(n[i]), "b": int(n[k])}
             for i, k in _forest(np.ascontiguousarray(p).view(np.uint64), distance)]
            for n, p in zip(nodes, prints)])

    return (groups.where(F.size("members") > 1)
            .select(F.explode(connected("members.node", "members.print")).alias("link"))
            .select("link.a", "link.b"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Per document its `fingerprint` (16 hex digits) and `component_id`, the smallest document
    id that can be reached over steps of at most `distance` differing bits."""
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, words)) for t in texts], dtype="int64")

    found = stored(docs.select("doc_id", printed("text").alias("print")), "fingerprints")
    prints = stored(found.groupBy("print").agg(F.min("doc_id").cast("long").alias("node")),
                    "distinct-fingerprints")
    groups = components(links(prints.where("node is not null"), distance))
    grouped = prints.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return found.join(grouped, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Only the documents with the smallest id of their group; rows without an id stay."""
    groups = near_duplicates(docs, words, distance)
    return without(docs, groups.where("component_id < doc_id"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document, over three-word shingles and three bits."""
    return near_duplicates(read(spark, folder, "documents"))
