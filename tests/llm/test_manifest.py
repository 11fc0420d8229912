"""Merkle manifest against trees built one by one, and its proofs."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from podium.llm.manifest import (FIELDS, folded, leaf_digest, manifest, path_digest,
                                 verified_manifest)
from tests.llm.rows import odd_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """Root of the leaves, and for each leaf its siblings' digests, bottom up."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[k:k + fanout] for k in range(0, len(level), fanout)]
        for leaf, place in enumerate(at):
            siblings[leaf] += [d for k, d in enumerate(runs[place // fanout]) if k != place % fanout]
            at[leaf] = place // fanout
        level = [digest(*run) for run in runs]
    return level[0], siblings


def expected(rows, fanout):
    """(id, leaf, subroot, root, proof) of rows (id, group, leaf digest)."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([r[2] for r in groups[g]], fanout) for g in names]
    root, above = tree([t[0] for t in trees], fanout) if trees else (None, [])
    return sorted(((r[0], r[2], subroot, root, digest(*own, *upper))
                   for g, (subroot, siblings), upper in zip(names, trees, above)
                   for r, own in zip(groups[g], siblings)), key=str)


def test_equals_single_trees(spark):
    for fanout, count in ((2, 1), (2, 45), (3, 82), (16, 300)):
        rows = spark.range(count).select(
            F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"),
            F.expr("if(id % 3 = 0, 'hot', if(id % 11 = 1, null, 's' || id % 23))").alias("source"))
        found = manifest(rows, F.col("leaf"), fanout=fanout).select(
            "doc_id", "leaf", "subroot", "root", path_digest(), folded(F.col("leaf"))).collect()
        assert all(r[5] == r.root for r in found)
        want = expected([(r.doc_id, r.source, r.leaf) for r in rows.collect()], fanout)
        assert sorted((tuple(r[:5]) for r in found), key=str) == want


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("source", F.expr("if(doc_id < 5, null, 'web')"))
    docs = docs.withColumn("n_chars", F.length("text"))
    leaf = leaf_digest(*(F.col(c) for c in FIELDS))
    rows = docs.select("doc_id", "source", leaf.alias("leaf")).collect()
    assert digest("1:3", "-", "2:xx", "-", "-") in {r.leaf for r in rows}
    found = manifest(docs, leaf, fanout=4).select("doc_id", "leaf", "subroot", "root", path_digest())
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows, 4)
    assert manifest(docs.limit(0), leaf).collect() == []


def test_changed_rows_fail(spark, tmp_path):
    docs = spark.range(200).selectExpr(
        "id as doc_id", "'Text ' || id as text", "'en' as lang", "'s' || id % 3 as source",
        "cast(null as bigint) as n_chars")
    docs = docs.withColumn("text", F.expr("if(doc_id % 2 = 0, text, lower(text))"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    wrong = {r.doc_id for r in verified_manifest(spark, str(tmp_path)).where("not verified").collect()}
    fifth = {r.doc_id for r in docs.where("crc32(string(doc_id)) % 5 = 0").collect()}
    assert wrong == {k for k in fifth if k % 2 == 0} and wrong
