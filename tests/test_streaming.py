"""Streaming jobs equal their batch forms over several micro-batches, out-of-order arrival
and a restart from the checkpoint."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.operators import changes
from podium.plans import jobs
from podium.sources.tables import read_table
from podium.streaming import topic_boards
from tests.conftest import data_dir

SOURCE = data_dir("sf0.01")


def split_table(spark, name, parts, folder, key):
    """Write table `name` as `parts` files, rows spread by a hash of `key` so later files
    hold earlier rows; returns the file folders in arrival order."""
    df = read_table(spark, SOURCE, name)
    staged = f"{folder}/staged-{name}"
    df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    return [f"{staged}/_part={p}" for p in range(parts)]


def land(files, folder, name):
    """Move staged files into the table folder `<folder>/<name>.parquet/` (one arrival)."""
    import glob
    import os
    target = f"{folder}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for src in files:
        found = [src] if os.path.isfile(src) else sorted(glob.glob(f"{src}/*.parquet"))
        assert found, src
        for i, f in enumerate(found):
            shutil.copy(f, f"{target}/{os.path.basename(src)}-{i}.parquet")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="podium-stream-")


def rows(df, cols=None):
    """Rows as a sorted list; None sorts before any value."""
    got = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(got, key=lambda r: tuple((v is not None, v) for v in r))


def test_leaderboard_report_stream_equals_validated_batch(spark, folder):
    parts = split_table(spark, "score_topic", 3, folder, "offset")
    land(parts, folder, "score_topic")
    got = topic_boards.leaderboard_report_stream(spark, folder, max_files=1)
    assert rows(got) == rows(jobs.validated_leaderboard_report(spark, SOURCE))


def test_report_stream_retracts_records_of_corrected_lists(spark, folder):
    """Made-up messages: batch 1 names Ann first; a later correction of batch 1's names
    drops her, so her record in batch 2 becomes her first."""
    import json
    from podium.sources.tables import SCORE_TOPIC

    def msgs(rows, first_offset):
        return spark.createDataFrame(
            [(t.encode(), json.dumps({"type": t, "batch_id": b, "data": d}).encode(),
              "athlete-scores", 0, first_offset + i, None, 0)
             for i, (t, b, d) in enumerate(rows)], SCORE_TOPIC)

    first = msgs([("name", 1, ["Ann", "Bo"]), ("score", 1, [9, 1]), ("nationality", 1, ["X", "Y"]),
                  ("name", 2, ["Ann"]), ("score", 2, [2]), ("nationality", 2, ["Z"])], 0)
    correction = msgs([("name", 1, ["Cy", "Bo"])], 10)
    first.coalesce(1).write.parquet(f"{folder}/staged-a")
    correction.coalesce(1).write.parquet(f"{folder}/staged-b")
    work = f"{folder}/work"
    land([f"{folder}/staged-a"], folder, "score_topic")
    before = topic_boards.leaderboard_report_stream(spark, folder, work=work)
    assert "Top Three: Ann (9), Bo (1)" in [r.line for r in before.collect()]
    land([f"{folder}/staged-b"], folder, "score_topic")
    after = [r.line for r in topic_boards.leaderboard_report_stream(spark, folder, work=work).collect()]
    assert "Top Three: Cy (9), Ann (2), Bo (1)" in after
    assert "Z: Avg=2.0, Top=Ann (2)" in after
