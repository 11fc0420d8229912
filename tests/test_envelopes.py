"""Column envelopes: decode, route, assemble, zip, validate and encode, checked on small
made-up messages and against a plain-Python reading of the stored topic."""

import json
import os

import pytest
from pyspark.sql import functions as F

from podium.functions import envelopes as env
from podium.operators import envelopes
from podium.plans import report
from podium.sources.tables import SCORE_TOPIC, read_table
from tests.conftest import data_dir


def topic(spark, values, keys=None):
    """Messages at offsets 0.. of partition 0 (made up for the test)."""
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else (v if isinstance(v, bytes) else json.dumps(v).encode())
        key = (keys[i] if keys else None)
        rows.append((key, raw, "athlete-scores", 0, i, None, 0))
    return spark.createDataFrame(rows, SCORE_TOPIC)


SAMPLE = [{"type": "name", "data": ["Alex", "Peter", "Josef", "Max", "Peter"]},
          {"type": "score", "data": [7, 2, 8, 4, 2]},
          {"type": "nationality", "data": ["Austria", "US", "US", "Austria", "US"]}]


def report_of(records):
    order = {"group": 0, "best": 1, "top": 2}
    rows = report.report_lines(report.build(records, order=("batch_id", "pos"))).collect()
    return [r.line for r in sorted(rows, key=lambda r: (order[r.section], r.position))]


def test_sample_messages_give_the_report(spark):
    records = envelopes.records_from_topic(topic(spark, SAMPLE), fail_on_malformed=True)
    assert records.count() == 5
    assert report_of(records) == [
        "Austria: Avg=5.5, Top=Alex (7)", "US: Avg=5.0, Top=Josef (8)",
        "Best Group: Austria (Avg=5.5)", "Top Three: Josef (8), Alex (7), Max (4)"]


def test_messages_are_echoed_compactly(spark):
    spaced = [b'{"type": "score", "data": [7, 2]}', b'{"type": "name"}']
    got = [r.message for r in envelopes.messages(envelopes.decode(topic(spark, spaced)))
           .orderBy("offset").collect()]
    assert got == ["Type: score, Data: [7,2]", None]


def test_uneven_lists_stop_at_the_shortest(spark):
    msgs = [{"type": "name", "data": ["A", "B", "C"]}, {"type": "score", "data": [1, 2]},
            {"type": "nationality", "data": ["X", "Y", "Z"]}]
    got = envelopes.records_from_topic(topic(spark, msgs)).orderBy("pos").collect()
    assert [(r.name, r.score, r.nationality) for r in got] == [("A", 1, "X"), ("B", 2, "Y")]


def test_malformed_message_fails(spark):
    with pytest.raises(Exception, match="malformed"):
        envelopes.records_from_topic(topic(spark, SAMPLE + [b"nope"]),
                                     fail_on_malformed=True).collect()
    with pytest.raises(Exception, match="malformed"):
        envelopes.decode_text(envelopes.decode(topic(spark, [b""]), True)).collect()


def test_tombstones_are_skipped(spark):
    records = envelopes.records_from_topic(topic(spark, SAMPLE + [None]), fail_on_malformed=True)
    assert records.count() == 5


@pytest.mark.parametrize("missing", [{"type": "score", "data": []}, {"type": "score"}, None])
def test_incomplete_triple_gives_no_report(spark, missing):
    msgs = [SAMPLE[0], SAMPLE[2]] + ([missing] if missing else [])
    assert report_of(envelopes.records_from_topic(topic(spark, msgs))) == []


def test_later_message_of_a_type_wins_and_other_types_are_ignored(spark):
    msgs = SAMPLE + [{"type": "score", "data": [1, 1, 1, 1, 1]}, {"type": "age", "data": [30]}]
    records = envelopes.records_from_topic(topic(spark, msgs)).collect()
    assert {r.score for r in records} == {1}


def test_latest_message_without_data_empties_its_list(spark):
    msgs = SAMPLE + [{"type": "score", "batch_id": 0}]
    assembled = envelopes.assemble(envelopes.typed(envelopes.route(
        envelopes.decode(topic(spark, msgs))))).collect()
    assert assembled[0].scores is None


def test_non_ascii_survives_encode_then_decode(spark):
    batches = spark.createDataFrame([(3, ["Zoë", None, "Thöë"], [1, None, 3], ["Å", "B", None])],
                                    "batch_id bigint, names array<string>, scores array<bigint>, "
                                    "nationalities array<string>")
    encoded = envelopes.encode_batches(batches)
    as_topic = encoded.select(F.col("key"), F.col("value"), F.lit("t").alias("topic"),
                              F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              F.current_timestamp().alias("timestamp"),
                              F.lit(0).alias("timestampType"))
    back = envelopes.assemble(envelopes.typed(envelopes.route(envelopes.decode(as_topic)))).collect()
    assert (back[0].batch_id, back[0].names, back[0].scores, back[0].nationalities) == (
        3, ["Zoë", None, "Thöë"], [1, None, 3], ["Å", "B", None])


def test_publish_then_assemble_returns_each_batch_in_seq_order(spark):
    rows = [(s, f"n{s}", s % 11, f"g{s % 4}") for s in range(0, 1000, 7)] + [(14, "n14", 3, "g2")]
    recs = spark.createDataFrame(rows, "seq bigint, name string, score bigint, nationality string")
    msgs = envelopes.encode_batches(envelopes.batch_records(recs, width=100))
    as_topic = msgs.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                           F.monotonically_increasing_id().alias("offset"),
                           F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    zipped = envelopes.records_from_topic(as_topic, fail_on_malformed=True)
    got = sorted((r.batch_id, r.pos, r.name, r.score) for r in zipped.collect())
    expected = []
    for b in sorted({s // 100 for s, *_ in rows}):
        in_batch = sorted(r for r in rows if r[0] // 100 == b)
        expected += [(b, i, r[1], r[2]) for i, r in enumerate(in_batch)]
    assert got == expected


def test_quarantine_reasons(spark):
    msgs = [SAMPLE[0], b"", b"{bad", b'["a"]', {"data": [1]}, {"type": 5, "data": [1]},
            {"type": "age", "data": [1]}, {"type": "score"}, {"type": "score", "data": 3},
            {"type": "score", "data": [1, "2"]}, {"type": "name", "data": ["a", 1]}, None,
            {"type": "score", "data": [1, None, 3]}]
    valid, rejected = envelopes.quarantine(topic(spark, msgs))
    got = {r.offset: r.reason for r in rejected.collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "malformed", 4: "no_type", 5: "no_type",
                   6: "unknown_type", 7: "no_data", 8: "no_data", 9: "bad_element",
                   10: "bad_element"}
    assert sorted(r.offset for r in valid.collect()) == [0, 12]


# --- against a plain-Python reading of the stored topic ---------------------------------

def python_topic_records(rows):
    """Sequential reading of the topic: decode, route, latest per (batch, type), zip."""
    latest = {}
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        if r["value"] is None:
            continue
        try:
            msg = json.loads(bytes(r["value"]).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(msg, dict) or msg.get("type") not in ("name", "score", "nationality"):
            continue
        latest[(msg.get("batch_id", 0), msg["type"])] = msg.get("data")
    out = set()
    for b in {k[0] for k in latest}:
        lists = [latest.get((b, t)) for t in ("name", "score", "nationality")]
        if any(not isinstance(x, list) or not x for x in lists):
            continue
        for i, (n, s, nat) in enumerate(zip(*lists)):
            out.add((b, i, n, s, nat))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_topic_records_match_a_sequential_reading(spark, scale):
    stored = read_table(spark, data_dir(scale), "score_topic")
    expected = python_topic_records([r.asDict() for r in stored.collect()])
    got = {tuple(r) for r in envelopes.records_from_topic(stored).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batches_positional_join_law(spark, scale):
    batches = read_table(spark, data_dir(scale), "column_batches")
    counts = {r.batch_id: r.n for r in envelopes.positional_join(batches)
              .groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    for b in batches.collect():
        lists = [b.names, b.scores, b.nationalities]
        n = 0 if any(x is None for x in lists) else min(len(x) for x in lists)
        assert counts.get(b.batch_id, 0) == n
    complete = envelopes.complete(batches)
    assert (sorted(envelopes.positional_join(complete).collect())
            == sorted(envelopes.positional_join(batches).collect()))


def test_data_dir_is_configured():
    assert os.path.isdir(data_dir("sf0.001"))


def test_record_order_sorts_like_batch_then_position(spark):
    big = 2 ** 63 - 1
    pairs = [(-big - 1, 0), (-big - 1, 2 ** 31 - 1), (-1, 5), (0, 0), (0, 2 ** 31 - 1), (1, 0),
             (7, 3), (7, 4), (big, 0), (big, 2 ** 31 - 1)]
    df = spark.createDataFrame(pairs, "batch_id bigint, pos int")
    got = [(r.batch_id, r.pos) for r in envelopes.with_record_order(df).orderBy("record_order").collect()]
    assert got == sorted(pairs)


@pytest.mark.parametrize("span", [3, 1 << 16])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_partition_report_matches_a_sequential_reading(spark, scale, span):
    from collections import Counter, defaultdict

    from podium.operators import topic_health
    stored = read_table(spark, data_dir(scale), "score_topic")
    by_part = defaultdict(list)
    for r in stored.collect():
        by_part[r.partition].append(r)
    want = set()
    for p, rows in by_part.items():
        rows.sort(key=lambda r: r.offset)
        late, latest = 0, None
        for r in rows:
            if latest is not None and r.timestamp < latest:
                late += 1
            latest = r.timestamp if latest is None else max(latest, r.timestamp)
        copies = Counter((bytes(r.key or b""), r.key is None, bytes(r.value)) for r in rows
                         if r.value is not None)
        offsets = [r.offset for r in rows]
        want.add((p, len(rows), sum(r.value is None for r in rows), min(offsets), max(offsets),
                  max(offsets) - min(offsets) + 1 - len(rows),
                  sum(n - 1 for n in copies.values()), late))
    got = {tuple(r) for r in topic_health.partition_report(stored, offset_span=span).collect()}
    assert got == want


def test_only_one_whole_json_object_is_valid(spark):
    # Made-up values: the first two are whole, the others have something after the object.
    values = ['{"type":"name","data":["a"]}', ' {"type":"name"} \n', '{"type":"name"} garbage',
              '{"type":"name"}{"type":"name"}', '{"type":"name"}]', '{"type":"name"},1', '', '{']
    rows = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(values)],
                                 "i int, value binary")
    valid = rows.where(env.is_object(env.parse_value(F.col("value")))).select("i").collect()
    assert sorted(r.i for r in valid) == [0, 1]
