"""Set faulty rows aside while the valid ones pass on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows that carry a `reason` (null if valid) in one pass, faulty and valid ones side by
    side below the new folder `path`, and return (valid rows without it, faulty rows)."""
    rows = checked.withColumn("valid", F.col("reason").isNull())
    rows.write.partitionBy("valid").parquet(path)
    stored = checked.sparkSession.read.schema(rows.schema).parquet(path)
    return (stored.where("valid").drop("valid", "reason"), stored.where("not valid").drop("valid"))
