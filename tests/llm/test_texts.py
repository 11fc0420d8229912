"""Sketches, benchmark decontamination and BPE coding, against exact results."""

import hashlib
import os
import random
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.decontamination import contaminated, without_benchmark
from podium.llm.sketches import containment, fingerprint, likeness, with_next, with_sketch
from podium.llm.tokens import decode, default_file, encode, token_digests
from tests.llm.rows import odd_documents, prose


def test_likeness_and_containment(spark):
    long, part = prose(1, 4000), " ".join(prose(1, 4000).split()[:500])
    rows = spark.createDataFrame([(long, part), (long, long), (part, prose(2, 300)), ("", " ")],
                                 "a string, b string")
    found = with_sketch(with_sketch(rows, "a", "x"), "b", "y").select(
        likeness("x", "y"), containment("y", "x")).collect()
    assert abs(found[0][0] - 0.125) < 0.05 and found[0][1] > 0.95
    assert tuple(found[1]) == tuple(found[3]) == (1, 1) and found[2][0] == 0


def test_short_texts_and_unions(spark):
    long = [prose(k, 300) for k in range(200)]
    rows = spark.createDataFrame([(" ".join(t.split()[50:56]), t) for t in long], "a string, b string")
    found = with_sketch(with_sketch(rows, "a", "x"), "b", "y")
    assert found.where(containment("x", "y") < 1).count() == 0
    both = spark.createDataFrame([(long[0], long[1], f"{long[0]} {long[1]}")], "a string, b string, c string")
    for text, sketch in (("a", "x"), ("b", "y"), ("c", "z")):
        both = with_sketch(both, text, sketch)
    row = both.select(F.array_union("x", "y").alias("u"), "z").first()
    assert set(row.u) <= set(row.z) and len(set(row.z) - set(row.u)) <= 4  # the seam's own shingles


def test_hashed_ids_spread_over_ranges(spark):
    docs = spark.range(6000).select(F.xxhash64("id").alias("doc_id"), F.lit("x").alias("text"))
    found = {r.doc_id: r.next_doc_id for r in with_next(docs, ["doc_id"], 100).collect()}
    order = sorted(found, reverse=True)
    assert [found[i] for i in order] == order[1:] + order[:1]


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def test_fingerprints_of_edited_texts(spark, tmp_path):
    texts = {k * 7919: prose(k, 30 + 9 * k % 400) for k in range(300)} | {5: None, 6: "", 8: "é 東京"}
    texts[9] = texts[7919]
    texts[10] = prose(77, 180_000)  # over a megabyte
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    order, errors = sorted(texts, reverse=True), []
    found = {r.doc_id: r for r in fingerprint(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts) and found[9].fingerprint == found[7919].fingerprint
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, following, row = texts[doc_id] or "", texts[after] or "", found[doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        errors.append(abs(row.near_edited - len(a & b) / len(a | b)))
    assert sum(errors) / len(errors) < 0.05


def test_next_document(spark):
    docs = odd_documents(spark)
    for rows in (1, 4, 1024):
        found = with_next(docs, ["doc_id"], rows).where("doc_id is not null and doc_id != 6")
        assert {r.doc_id: r.next_doc_id for r in found.collect()} == {
            11: 10, 10: 9, 9: 8, 8: 7, 7: 6, 5: 4, 4: 3, 3: 2, 2: 1, 1: 11}
        assert with_next(docs, ["doc_id"], rows).count() == docs.count()


def test_benchmark_passages(spark):
    items = [prose(100 + k, 30) for k in range(20)]
    items[4] = prose(104, 30, "äñéшд")
    edited = items[3].split()
    edited[10] = "changed"
    del edited[20]
    texts = [prose(k, 200) for k in range(50)]
    texts[7] += " " + items[0] + " " + texts[8]
    texts[9] = " ".join(edited) + " " + texts[9]
    texts[12] += " " + items[4].upper()
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, ""), (None, items[1])],
                                 "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")],
                                      "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert found - {(None, 1)} == {(7, 0), (9, 3), (12, 4)}
    kept = {r.doc_id for r in without_benchmark(docs, benchmark).collect()}
    assert kept == set(range(50)) - {7, 9, 12} | {90, 91, None}
    assert contaminated(docs, benchmark.limit(0)).count() == 0
    assert contaminated(docs.limit(0), benchmark).count() == 0


def test_often_copied_edited_passage(spark):
    item = prose(100, 40)
    edited = item.split()
    for k in (4, 14, 24, 34):
        edited[k] = "changed"
    texts = [item] + [f"{prose(k, 20)} {' '.join(edited)}" for k in range(1, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    found = {r.doc_id: r.score for r in contaminated(docs, benchmark).collect()}
    assert found == {0: 1.0} | dict.fromkeys(range(1, 60), 0.8)


def aligned(text, item):
    """Best local alignment by the plain recurrence."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        here = [0]
        for k, other in enumerate(text):
            here.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, here[k] - 1))
        best, above = max(best, *here), here
    return best


def test_leaks_equal_aligning_everything(spark):
    rng, words = random.Random(5), [f"w{k}" for k in range(60)]
    items = [rng.choices(words, k=n) for n in (2, 3, 9, 20, 20, 41)] + [["a", "b"] * 8]
    texts = [rng.choices(words, k=150) for _ in range(40)]
    for k, text in enumerate(texts):  # copies with more and more words changed, added and left out
        item, edited = items[k % len(items)], []
        for word in item:
            edited += rng.choices([[word], [word, "filler"], ["changed"], []], [60, k, k / 2, k / 2])[0]
        text[50:50] = edited
    filler = [w for k, word in enumerate(items[5]) for w in ([word, "um"] if k % 2 and k < 39 else [word])]
    texts += [["x"] * 30 + filler + ["y"] * 900 + filler]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(docs, benchmark).collect()}
    pairs = {(d, i): aligned(t, item) / len(item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    shares_pair = {(d, i) for d, i in pairs if set(zip(items[i], items[i][1:])) & set(zip(texts[d], texts[d][1:]))}
    assert found == {k: s for k, s in pairs.items() if s >= 0.5 and k in shares_pair}
    assert (40, 5) in found and len(found) > 25


def test_bpe_round_trip(spark):
    texts = ["", None, "a" * 20_000, "x <|endoftext|> y", " \r\n\t é 東京 🙂", prose(1, 900), "=-" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    coded = decode(encode(docs, default_file()), default_file()).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in coded:
        ids = model.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == (row.text or "")
    digests = token_digests(docs).join(docs, "doc_id")
    assert digests.where(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).count() == 7
