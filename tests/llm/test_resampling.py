"""Importance resampling and its interning table, against plain counting."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from podium.llm import resampling
from podium.llm.interning import Strings, intern
from podium.llm.resampling import benchmark_like_documents, bucket_counts, resampled, weighted
from tests.llm.rows import odd_documents, prose

CAPITALS = {k: k + 32 for k in range(65, 91)}


def runs(text, longest=1):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1)
            for k in range(len(words) - n + 1)]


def expected(docs, target, percent=10, least=20):
    """{id: (features, weight, score, rank)}"""
    def counts(texts):
        return Counter(zlib.crc32(w.encode()) % 10_000 for text in texts for w in runs(text))
    own, wanted = counts(docs.values()), counts(target)
    s, t = sum(own.values()) + 10_000, sum(wanted.values()) + 10_000
    out, drawn = {}, []
    for key, text in docs.items():
        buckets = [zlib.crc32(w.encode()) % 10_000 for w in runs(text)]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t)))
                     for b in buckets)
        share = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        out[key] = [len(buckets), weight, score, None]
        if len(buckets) >= least:
            drawn.append((-score, key))
    for rank, (_, key) in enumerate(sorted(drawn)[:percent * len(drawn) // 100], 1):
        out[key][3] = rank
    return {key: tuple(row) for key, row in out.items()}


def test_interning():
    words = [b"", b"a", b"ab", b"a" * 31, b"a" * 32, b"b" * 500, b"12345678", b"1234567", b"\xff" * 13]
    words = [words[k] for k in np.random.default_rng(1).integers(0, len(words), 400)]
    ends = np.cumsum([len(w) for w in words])
    strings = Strings(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert strings.xxh64().tolist() == [xxhash.xxh64_intdigest(w) for w in words]
    slots, owners = intern(strings)
    assert [strings[owners[k]] for k in slots] == words
    assert len(set(slots.tolist())) == len(set(words)) == (owners >= 0).sum()


def test_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(Strings, "xxh64", lambda self: np.full(len(self.starts), 7, np.uint64))
    data = np.frombuffer(b"abcabdabc", np.uint8)
    slots, _ = intern(Strings(data, np.array([0, 3, 6]), np.array([3, 6, 9])))
    assert slots[0] == slots[2] != slots[1]


def test_draw_equals_plain_counting(spark, tmp_path):
    texts = {k: prose(k, 5 + 7 * k % 90) + " É 12a'B" for k in range(400)}
    texts |= {500: None, 501: "", 502: "same text " * 12, 503: "same text " * 12, 504: prose(9, 4000)}
    target = [prose(k, 60) for k in range(20)] + [None]
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = benchmark_like_documents(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(texts, target)
    assert sum(r["rank"] is not None for r in found) > 30


def test_runs_of_words_over_pieces(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 100)
    texts = [prose(1, 300), "x" * 950 + " end", " " * 500, "one two", None, "A-b " * 200]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    column = docs.toArrow().column(0)
    for longest in (1, 3):
        want = Counter(zlib.crc32(w.encode()) % 50 for t in texts for w in runs(t, longest))
        found = Counter()
        rows = Counter()
        for bucket, count, slots, row in resampling._features(column, 50, longest):
            found.update(dict(enumerate(np.bincount(bucket, count, 50).astype(int).tolist())))
            rows.update(row.tolist())
            assert len(slots) == len(row)
        assert +found == want
        assert rows == +Counter({k: len(runs(t, longest)) for k, t in enumerate(texts)})


def test_odd_rows(spark):
    docs, empty = odd_documents(spark), odd_documents(spark, empty=True)
    found = resampled(docs, docs, percent=100, longest=2).collect()
    drawn = sorted(r["rank"] for r in found if r["rank"])
    assert len(found) == docs.count() and drawn == list(range(1, len(drawn) + 1))
    assert resampled(empty, docs).collect() == [] and bucket_counts(empty).sum() == 0
    assert resampled(docs, empty).count() == docs.count()
    assert weighted(docs, np.ones(10, np.int64)).columns == [
        *docs.columns, "n_words", "n_features", "weight"]
