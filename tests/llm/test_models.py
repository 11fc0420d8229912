"""Trained operators: held-out accuracy, exact counts, and results for odd rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import language, ngrams, quality, secrets
from podium.llm.eliasfano import EliasFano
from tests.llm.rows import odd_documents, prose


def two_kinds(spark, first: str, second: str):
    """Made-up texts over two alphabets."""
    rows = [(k, prose(k, 60, "abcdefgh" if k % 2 else "efghijkl"), first if k % 2 else second)
            for k in range(200)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_language(spark):
    docs = two_kinds(spark, "aa", "bb")
    found = language.identify(docs.where("doc_id >= 100"), language.train(docs.where("doc_id < 100")))
    assert found.where("lang_pred = lang and score > 0.5").count() == 100
    odd = language.identify(odd_documents(spark), language.train(docs))
    assert {r.doc_id for r in odd.where("lang_pred = 'und'").collect()} == {3, 4, 5}
    untrained = language.identify(docs, language.train(docs.limit(0)))
    assert untrained.where("lang_pred = 'und' and score = 0").count() == 200
    assert language.in_known_language(odd_documents(spark, empty=True)).count() == 0


def test_quality(spark):
    docs = two_kinds(spark, "1", "0").withColumn("label", F.col("lang").cast("int"))
    found = quality.score(docs.where("doc_id >= 100"), quality.train(docs.where("doc_id < 100")))
    assert found.where("(score >= 0.5) = (label = 1)").count() >= 98
    odd = odd_documents(spark)
    assert quality.score(odd, quality.train(docs)).where("score between 0 and 1").count() == odd.count()
    assert quality.score(odd, quality.train(docs.limit(0))).where("score = 0.5").count() == odd.count()


@pytest.mark.parametrize("top", [5, 64, 100_000, (1 << 64) - 1])
def test_successor_search(top):
    rng = np.random.default_rng(1)
    numbers = np.unique(rng.integers(0, top, 2000, dtype=np.uint64))
    wanted = np.concatenate([numbers, rng.integers(0, top, 2000, dtype=np.uint64)])
    found = EliasFano.of(numbers).find(wanted)
    place = {int(n): k for k, n in enumerate(numbers)}
    assert found.tolist() == [place.get(int(w), -1) for w in wanted]


def test_language_model(spark):
    docs = odd_documents(spark)
    rows = ngrams.score(docs, ngrams.train(docs)).collect()
    tokens = [[w for w in (r.text or "").lower().split(" ") for w in w.split()] + [None] for r in rows]
    count = Counter(t for own in tokens for t in own)
    total = sum(count.values())
    for r, own in zip(rows, tokens):
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in own)
        assert r.lm.n_tokens == r.lm.n_known == len(own)
        assert r.lm.base_score == pytest.approx(base) and r.lm.score < 0
    assert sum(r.lm.score for r in rows) > sum(r.lm.base_score for r in rows)
    untrained = ngrams.score(docs, ngrams.train(docs.limit(0)))
    assert untrained.where("lm.n_known = 0").count() == docs.count()


def expected_score(trained, own, order, discount=0.75):
    """log10 probability of a text's words and end, from plain counts of all sequences. The mark
    None ends a text and stands before its first word."""
    count = Counter(trained_word for text in trained for trained_word in text)
    total = sum(count.values())
    after = [Counter() for _ in range(order + 1)]  # by length, how often a sequence occurred
    for text in trained:
        marked = [None, *text]
        for size in range(2, order + 1):
            after[size].update(tuple(marked[k - size + 1:k + 1])
                               for k in range(size - 1, len(marked)))
    def chance(context, word):
        if not context:
            return (count[word] + 1) / (total + len(count) + 1)
        size = len(context) + 1
        held = {s: n for s, n in after[size].items() if s[:-1] == context}
        shorter = chance(context[1:], word)
        if not held:
            return shorter
        times = sum(held.values())
        return (max(held.get((*context, word), 0) - discount, 0) / times
                + discount * len(held) / times * shorter)
    marked = [None, *own]
    return sum(math.log10(chance(tuple(marked[max(0, k - order + 1):k]), marked[k]))
               for k in range(1, len(marked)))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_model_equals_plain_counting(spark, order):
    texts = [" ".join(np.random.default_rng(k).choice(list("aaaabbcde"), 3 + k % 40)) for k in range(90)]
    texts += ["", None, "z unknown a a b", texts[7], texts[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    trained = [[*(t or "").split(), None] for k, t in enumerate(texts) if k % 5]
    found = ngrams.score(docs, ngrams.train(docs.where("doc_id % 5 != 0"), order)).collect()
    for row in found:
        own = [*(row.text or "").split(), None]
        # each probability is kept to the nearest of 255 steps, 8% apart
        assert row.lm.score == pytest.approx(expected_score(trained, own, order), abs=0.02 * len(own))


def test_secrets(spark):
    # Made-up credentials and checksums.
    def row(k):
        value = f"{k * 7919:06x}" + "a1b2c3d4e5f60718"
        return ((f'some words token = "{value}" more' if k % 2 else f"see commit {value} for it"),
                value, k % 2 == 1)

    labelled = spark.createDataFrame([row(k) for k in range(200)] + [(None, "x", True)],
                                     "text string, value string, is_secret boolean")
    model = secrets.train(labelled.where("not startswith(value, '0')"))
    docs = labelled.withColumn("doc_id", F.monotonically_increasing_id())
    found = secrets.scan(docs, model).join(docs.drop("value"), "doc_id")
    assert found.where("(score >= 0.5) = is_secret").count() == found.count() == 200
    assert secrets.scan(odd_documents(spark), model).count() == 0
    assert secrets.scan(docs, secrets.train(labelled.limit(0))).where("score = 1").count() == 200


def test_assigned_secrets(spark):
    # Made-up passwords, short, without digits or with signs, and harmless words in their place.
    def row(k):
        value = (["value", "required", "string"][k % 3] if k % 2
                 else prose(k, 1, "bcdfghjkmpqwxz").title() + ["2024!", "@#$", ""][k % 3])
        return f'some words password = "{value}" more', value, k % 2 == 0

    labelled = spark.createDataFrame([row(k) for k in range(300)],
                                     "text string, value string, is_secret boolean")
    docs = spark.createDataFrame([(1, 'password = "Sommer2024!"'), (2, "password: required")],
                                 "doc_id bigint, text string")
    found = secrets.scan(docs, secrets.train(labelled)).collect()
    assert {(r.doc_id, r.value, r.score >= 0.5) for r in found} == {
        (1, "Sommer2024!", True), (2, "required", False)}


@pytest.mark.parametrize("text, values", [
    # Made-up credentials.
    ("Server=a;Password=ab;cd!;Token=x", ["ab;cd!", "x"]), ("key: token=ab!", ["ab!"]),
    ('{"api_key": "two words", "n": 1}', ["two words"]), ("DB_PASS='pässwörd€'", ["pässwörd€"]),
    ('secret="open', ["open"]), ("password= ", []), ("x" * 90 + "_token_" + "y" * 90 + "=ab!", ["ab!"]),
    ("password" + " " * 50 + ":" + "\t" * 50 + "ab!", ["ab!"]),
    ("postgres://app:Sommer2024!@db http://host:80/a@b", ["Sommer2024!"])])
def test_assigned_values(text, values):
    assert [text[b:e] for b, e in secrets.spans(text)] == values


def test_long_texts_are_read_once():
    # Made-up text: one very long run of names, and one of signs.
    text = "key" * 100_000 + " " + "token-" * 50_000 + "=" * 50_000
    assert len(secrets.spans(text)) <= 2


def test_secret_after_its_name(spark):
    # Made-up credentials in configuration lines.
    lines = [("password=", "a1b2c3d4e5f607"), ("db.host1=", "a1b2c3d4e5f607"),
             ("password=", "QUJDREVGR0g1Ng=="), ("id=", "ab=cd1234567")]
    labelled = spark.createDataFrame([(f"x {n}{v} y", v, 1.0) for n, v in lines],
                                     "text string, labelled string, label double")
    assert secrets.examples(labelled, frozenset()).count() == len(lines)
    for name, value in lines[:3]:
        assert [(name + value)[b:e] for b, e in secrets.spans(name + value)] == [value]
