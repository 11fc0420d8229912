"""Substring, line and SimHash dedup against brute force over small documents."""

import re

import numpy as np
import pytest
import xxhash

from podium.llm.line_dedup import drop_repeated_lines
from podium.llm.simhash import fingerprint, near_duplicates, one_of_each_group
from podium.llm.substring_dedup import (FILTER_BITS, LENGTH, drop_repeated_strings, filter_size,
                                        repeated_flanks)
from tests.llm.rows import odd_documents, prose


def test_substrings(spark):
    docs = odd_documents(spark)
    rows = drop_repeated_strings(docs).collect()
    data = [(r.doc_id, (r.text or "").encode(), r.substring_dedup) for r in rows]
    assert len(data) == docs.count() and rows[0].score == "score"
    for doc_id, own, found in data:
        earlier = {b[k:k + LENGTH] for i, b, _ in data if None not in (i, doc_id) and i < doc_id
                   for k in range(len(b) - LENGTH + 1)}
        gone = [False] * len(own)
        for k in range(len(own) - LENGTH + 1):
            if own[k:k + LENGTH] in earlier:
                gone[k:k + LENGTH] = [True] * LENGTH
        assert found.kept == bytes(b for b, g in zip(own, gone) if not g)
        assert (found.n_bytes, found.n_removed) == (len(own), sum(gone))


def test_filter_of_repeated_strings_grows_with_the_text(spark):
    assert filter_size(0) == FILTER_BITS and filter_size(6 << 30) == 4 * FILTER_BITS
    docs = spark.createDataFrame([(prose(k % 20, 2000),) for k in range(40)], "text string")
    small, large = (repeated_flanks(docs, 6, size) for size in (1 << 12, 1 << 18))
    flanked = np.random.default_rng(1).integers(0, 1 << 63, 10000).astype(np.uint64) * np.uint64(2)
    passed = [f.has(flanked).mean() for f in (small, large)]
    assert passed[0] > 10 * passed[1], passed


def line_key(line):
    return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\v\f\r"))


def test_lines(spark):
    docs = odd_documents(spark)
    rows = drop_repeated_lines(docs).collect()
    before = [(r.doc_id, r.text or "") for r in docs.collect()]
    first = {}
    for doc_id, text in before:
        for line in text.split("\n"):
            if doc_id is not None:
                first[line_key(line)] = min(doc_id, first.get(line_key(line), doc_id))
    expected = sorted((str(i), "\n".join(
        x for x in text.split("\n")
        if i is None or len(line_key(x)) < 10 or first[line_key(x)] == i)) for i, text in before)
    assert sorted((str(r.doc_id), r.text) for r in rows) == expected
    assert sum(r.line_dedup.n_dropped for r in rows) > 0


def test_fingerprint_follows_its_definition():
    for text in (None, "", "One two", "A b c d É", prose(5, 500)):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == bits


@pytest.mark.parametrize("distance", [3, 10])
def test_groups_match_all_pairs(spark, distance):
    base = [prose(k, 300) for k in range(12)]
    texts = [b if k == 0 else b + f" extra{k}" * k for b in base for k in range(5)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, distance=distance).collect()}
    prints, group = [fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for k, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    group[i] = min(group[i], group[k])
    assert found == dict(enumerate(group)) and len(set(group)) < len(texts)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {1, 3, None} <= {r.doc_id for r in kept.collect()}
    none = odd_documents(spark, empty=True)
    for operator in (drop_repeated_strings, drop_repeated_lines, near_duplicates, one_of_each_group):
        assert operator(none).count() == 0
