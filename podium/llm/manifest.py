"""Merkle manifest of a dataset: one digest for every row, group and the whole, with proofs.

Rows are the leaves of one tree for each group (such as a source); the groups' roots are the leaves
of a last tree. Every node is labelled with the interval of leaf places that it covers. Up the
trees, `fanout` neighbouring nodes at a time become their parent. Down again, every family of
siblings is joined to the family whose interval contains its own, by tree and place in the level, so
that a join key never has more than `fanout` rows, however large a group is. What a parent's
interval holds beside a node's own are the node's siblings; these, level by level, are its proof.

Digests are lowercase hex SHA-256 of their inputs, one after the other. A leaf's inputs are its
fields, each as byte length, colon and value, or `-` if null.

Defined results: rows without a group form a group of their own, which comes first; rows without an
order value come first in their group; rows that tie are ordered by digest; repeated rows are leaves
of their own; a group of one row has that leaf as its root; an empty table has no leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.tables import read, remainder, stored
from podium.operators.ranking import numbered

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)), 256)


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda m: m["digest"]), "")


def _siblings(members: Column, low: Column, high: Column) -> Column:
    """What the members' interval holds before and after the node from `low` to `high`."""
    return F.struct(_joined(F.filter(members, lambda m: m["high"] <= low)).alias("left"),
                    _joined(F.filter(members, lambda m: m["low"] >= high)).alias("right"))


def _families(leaves: DataFrame, largest: int, fanout: int) -> list[DataFrame]:
    """Families of siblings level by level, from leaves (tree, size, low, digest, row) of trees
    with at most `largest` leaves."""
    nodes, levels, width = leaves.withColumn("high", F.col("low") + 1), [], 1
    while not levels or width < largest:
        place = F.expr(f"low div {width * fanout}").alias("place")
        member = F.struct(*(c for c in ("low", "high", "digest", "row") if c in nodes.columns))
        own = F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(
            F.sha2(_joined(F.col("members")), 256))
        levels.append(stored(
            nodes.where((F.col("size") > width) | F.lit(not levels))
            .groupBy("tree", "size", place)
            .agg(F.array_sort(F.collect_list(member)).alias("members"))
            .select("tree", "size", "place", "members", own.alias("digest"),
                    F.col("members")[0]["low"].alias("low"),
                    F.element_at("members", -1)["high"].alias("high")), "manifest-level"))
        nodes = levels[-1].drop("place", "members")
        width *= fanout
    return levels


def _whole() -> Column:
    return F.col("high") - F.col("low") == F.col("size")


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest): the node of every tree that covers all of it."""
    tops = levels[0].where(_whole()).select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.where(_whole()).select("tree", "digest"))
    return tops


def _proven(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(row, leaf, path, subroot, root) of every leaf, from the families and each tree's
    (tree, path, subroot, root)."""
    inherited = ["path", "subroot", "root"]
    above = None
    for level in reversed(levels):
        own = level.drop("digest")
        found = own.where(_whole()).join(tops, "tree")
        if above is not None:
            parent = above.select("tree", F.col("place").alias("up"), F.col("low").alias("from"),
                                  F.col("high").alias("to"), F.col("members").alias("around"),
                                  *inherited)
            inner = (own.where(~_whole()).withColumn("up", F.expr(f"place div {fanout}"))
                     .join(parent, ["tree", "up"])
                     .where((F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))))
            beside = F.array(_siblings(F.col("around"), F.col("low"), F.col("high")))
            found = found.unionByName(inner.withColumn("path", F.concat(beside, "path"))
                                      .select(*found.columns))
        above = found
    leaf = F.col("member")
    beside = F.array(_siblings(F.col("members"), leaf["low"], leaf["high"]))
    return above.withColumn("member", F.explode("members")).select(
        leaf["row"].alias("row"), leaf["digest"].alias("leaf"),
        F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(beside, "path")).alias("path"),
        "subroot", "root")


def manifest(rows: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id",
             keep: dict[str, Column] | None = None, fanout: int = FANOUT) -> DataFrame:
    """Every row's `order` column and `leaf` digest, its `path` (the siblings left and right of it,
    level by level to the root), its group's `subroot` and the dataset's `root`. `keep` names
    further columns to carry along."""
    keep = {order: F.col(order)} | (keep or {})
    digests = stored(rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("digest"),
        F.struct(*(v.alias(k) for k, v in keep.items())).alias("row")), "manifest-leaves")
    placed = numbered(digests, F.asc_nulls_first("group"), F.asc_nulls_first("order"), "digest")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = stored(numbered(groups, F.asc_nulls_first("group"), name="tree"), "manifest-groups")
    leaves = placed.join(trees.withColumnRenamed("group", "of"), F.expr("group <=> of")).select(
        "tree", "size", (F.col("place") - F.col("first")).alias("low"), "digest", "row")
    count, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    levels = _families(leaves, largest, fanout)
    roots = _tops(levels).select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
        (F.col("tree") - 1).alias("low"), "digest", F.struct("tree").alias("row"))
    upper = _families(roots, count, fanout)
    start = _tops(upper).select("tree", F.array().cast(_PATH).alias("path"),
                                F.lit(None).cast("string").alias("subroot"),
                                F.col("digest").alias("root"))
    tops = stored(_proven(upper, start, fanout).select(
        "row.tree", "path", F.col("leaf").alias("subroot"), "root"), "manifest-roots")
    return _proven(levels, tops, fanout).select("row.*", "leaf", "path", "subroot", "root")


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that a leaf digest and its siblings give."""
    return F.aggregate(path, leaf, lambda below, beside: F.sha2(
        F.concat(beside["left"], below, beside["right"]), 256))


def path_digest(path: str = "path") -> Column:
    """One digest for all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of `documents`, and each row's proof checked against a copy of the table in which a
    fifth of the rows, by document id, have their capitals A-Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    own = [F.col(c) for c in FIELDS]
    changed = leaf_digest(*own[:-1], F.translate("text", capitals, capitals.lower()))
    proofs = manifest(read(spark, folder, "documents"), leaf_digest(*own),
                      keep={"changed": F.when(remainder(5) == 0, changed)})
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", path_digest().alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
