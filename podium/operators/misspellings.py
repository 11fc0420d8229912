"""Names that differ by one character, and so may be one athlete counted twice.

A name gets a key for itself and one for each of its characters left out. Two names are one
insertion apart if one's own key is among the other's, and one replacement apart if they agree when
the same character is left out. Keys are hashes, so that a name of n characters takes n numbers and
not n copies of itself; the pairs found are compared exactly. No names are compared but those that
share a key.

Most names have no such neighbour, so a few hashes of each come first: of the name without one of its
four quarters. A misspelling lies in one quarter and leaves the rest alike, so characters are left out
only in the quarters outside of which another name is the same.

The keys take many times the room of the compressed names that their size is estimated by, so all
joins are merge joins, which never hold a whole table in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.quality import normalized_counts
from podium.session import fresh_dir

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_QUARTERS = 4


def keys(name: str) -> tuple[int, np.ndarray]:
    """The name's own key, and its keys without each character."""
    points = np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(points), _BASE, np.uint64)
    powers[:1] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(
        points * np.multiply.accumulate(powers), dtype=np.uint64)])
    return int(sums[-1]), sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_BACK)


def _quarter(part: Column) -> tuple[Column, Column, Column]:
    """Size, begin and end of a quarter of `name`: parts 0 to 3 are its own. Parts 4 to 7 are those of a
    name one character shorter, which this name is if one from `begin` to `end` is left out."""
    size = F.length("name") - F.when(part < _QUARTERS, 0).otherwise(1)
    begin, end = (F.floor(size * (part % _QUARTERS + k) / _QUARTERS).cast("int") for k in (0, 1))
    return size, begin, end


def alike_parts(names: DataFrame) -> DataFrame:
    """(id, parts): of the names (id, name), those that equal another name but for some of their
    quarters, and these quarters."""
    def rest(part: Column) -> Column:
        size, begin, end = _quarter(part)
        return F.xxhash64(part % _QUARTERS, size, F.left("name", begin), F.right("name", size - end))

    rests = names.select("id", F.posexplode(F.array(
        *(rest(F.lit(part)) for part in range(2 * _QUARTERS)))).alias("part", "rest"))
    same = Window.partitionBy("rest")
    return (rests.withColumn("alike", F.count("*").over(same))
            .withColumn("of_this_size", F.count_if(F.col("part") < _QUARTERS).over(same))
            .where("alike > 1 and of_this_size > 0")
            .groupBy("id").agg(F.collect_set("part").alias("parts")))


def one_character_apart(records: DataFrame) -> DataFrame:
    """(name, other_name, records, other_records): pairs of normalized names that one inserted,
    removed or replaced character makes equal, with the records of each."""
    @F.pandas_udf("struct<own:bigint,others:array<bigint>>")
    def keyed(names: pd.Series) -> pd.DataFrame:
        found = [keys(name) for name in names]
        return pd.DataFrame({"own": np.array([own for own, _ in found], np.uint64).view(np.int64),
                             "others": [others.view(np.int64) for _, others in found]})

    def left_out(part: Column) -> Column:
        _, begin, end = _quarter(part)
        count = end - begin + F.when(part < _QUARTERS, 0).otherwise(1)
        return F.struct(begin.alias("begin"), F.slice("keys.others", begin + 1, count).alias("others"))

    spark = records.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    names = stored(normalized_counts(records).select(
        F.monotonically_increasing_id().alias("id"), F.col("normalized").alias("name"), "records"), "names")
    found = stored(names.hint("merge").join(alike_parts(names), "id")
                   .select("id", "name", "parts", keyed("name").alias("keys"))
                   .select("id", "keys.own", F.transform("parts", left_out).alias("quarters")), "name_keys")

    others = (found.select("id", F.inline("quarters"))
              .select("id", "begin", F.posexplode("others").alias("at", "key"))
              .select("id", (F.col("begin") + F.col("at")).alias("at"), "key"))
    own = found.select(F.col("id").alias("a"), F.col("own").alias("key")).hint("merge")
    inserted = own.join(others.select(F.col("id").alias("b"), "key"), "key")
    replaced = others.select(F.col("id").alias("a"), "at", "key").hint("merge").join(
        others.select(F.col("id").alias("b"), "at", "key"), ["at", "key"]).where("a < b")
    pairs = inserted.select("a", "b").union(replaced.select("a", "b")).distinct()
    one = names.select(F.col("id").alias("a"), F.struct("name", "records").alias("one"))
    two = names.select(F.col("id").alias("b"), F.struct("name", "records").alias("two"))
    compared = pairs.join(one.hint("merge"), "a").join(two.hint("merge"), "b").where(
        F.levenshtein("one.name", "two.name", 1) == 1)
    low, high = F.least("one", "two"), F.greatest("one", "two")
    return compared.select(low["name"].alias("name"), high["name"].alias("other_name"),
                           low["records"].alias("records"), high["records"].alias("other_records"))
