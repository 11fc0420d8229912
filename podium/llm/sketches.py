"""Threshold-scaled sketches of documents, with built-in functions only.

A document's sketch keeps every five-word shingle hash that lies below a fixed fraction of the hash
range. The fraction is the same for all documents, so sketches grow with their documents, the union
of two sketches is the sketch of both texts together, and the share of a small document that a very
large one contains can be told as well as that of two equals.

Words are runs of characters other than ASCII white space. A text of fewer than five words is one
shingle. Defined results: null text counts as empty; equal texts have equal sketches; a very short
text may keep no hash at all, and two empty sketches count as alike and as holding each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.tables import nested, read, unnested

WORDS = 5
SCALE = 2
RANGE_ROWS = 1024
MOST_RANGES = 1 << 14


def with_sketch(frame: DataFrame, text: str, column: str, scale: int = SCALE) -> DataFrame:
    """Add the sorted distinct shingle hashes of `text` below 1/scale of the hash range. Words and
    hashes are columns of their own for a moment, so that they are made once and read twice."""
    words, hashes = f"{column}_words", f"{column}_hashes"
    last = F.greatest(F.size(words) - (WORDS - 1), F.lit(1))
    below = F.lit(-(1 << 63) + (1 << 64) // scale)
    return (frame
            .withColumn(words, F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
            .withColumn(hashes, F.transform(F.sequence(F.lit(1), last),
                                            lambda k: F.xxhash64(F.slice(words, k, WORDS))))
            .withColumn(column, F.array_sort(F.array_distinct(
                F.filter(hashes, lambda h: h < below))))
            .drop(words, hashes))


def shared_part(a: str, b: str) -> Column:
    """Hashes that two sketches share."""
    return F.size(F.array_intersect(a, b))


def likeness(a: str, b: str) -> Column:
    """Estimated share of all shingles of two texts that both have."""
    both = shared_part(a, b)
    every = F.size(a) + F.size(b) - both
    return F.when(every == 0, 1.0).otherwise(F.try_divide(both, every))


def containment(a: str, b: str) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.try_divide(shared_part(a, b), F.size(a)))


def _range_of(bounds: list[int]) -> Column:
    """How many of the ascending `bounds` are at most `id`, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        (below + step <= len(bounds)) & (F.get(table, below + step - 1) <= F.col("id")),
        below + step).otherwise(below))


def with_next(docs: DataFrame, columns: list[str], rows: int = RANGE_ROWS) -> DataFrame:
    """Add `next_<column>` from the document with the next smaller id (the greatest after the
    least). Rows without an id have no next document.

    Documents are shuffled once, by ranges of about `rows` ids that hold equally many documents
    however the ids are spread; there are at most MOST_RANGES. The first document of each range
    also goes to the range before, whose last document it follows."""
    doc_id = F.col("doc.doc_id").cast("bigint")
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("id"))
    count = min(-(-ids.count() // rows), MOST_RANGES)
    bounds = ids.agg(F.percentile_approx("id", [k / count for k in range(1, count)],
                                         10 * count)).first()[0] if count > 1 else []
    bounds = sorted(set(bounds))
    heads = sorted(ids.groupBy(_range_of(bounds).alias("range")).agg(F.max("id").alias("id"))
                   .collect(), reverse=True)  # at most one row for each range
    after = dict(zip([h.range for h in heads], [*(h.id for h in heads[1:]), *(h.id for h in heads[:1])]))
    follows = docs.sparkSession.createDataFrame(list(after.items()), "before int, follows bigint")
    own = nested(docs).withColumn("id", doc_id).join(
        F.broadcast(follows.groupBy("follows").agg(F.collect_list("before").alias("before"))),
        doc_id == F.col("follows"), "left")
    spread = F.when(doc_id.isNull(), -1 - F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20)))
    places = F.concat(
        F.array(F.struct(F.coalesce(spread, _range_of(bounds)).cast("int").alias("range"),
                         F.lit(False).alias("copy"))),
        F.transform(F.coalesce("before", F.array().cast("array<int>")),
                    lambda r: F.struct(r.alias("range"), F.lit(True).alias("copy"))))
    placed = own.select("doc", F.explode(places).alias("place"))
    order = Window.partitionBy("place.range").orderBy("place.copy", doc_id.desc())
    following = placed.select("doc", "place.copy", *(
        F.lead(f"doc.{c}").over(order).alias(f"next_{c}") for c in columns))
    return unnested(following.where("not copy"), docs,
                    **{f"next_{c}": F.when(doc_id.isNotNull(), F.col(f"next_{c}")) for c in columns})


def _written(sketch: str) -> Column:
    """The sketch as text: its hashes of 16 hex digits one after the other."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch of every document and of an edited text (its last half replaced by the beginning of
    the next document), with their likeness and that to the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select("doc_id", text.alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    following = F.coalesce("next_text", F.lit(""))
    found = with_next(docs, ["text"]).select(
        "doc_id", "text", following.alias("following"),
        F.concat(F.left("text", F.length("text") - half), F.left(following, half)).alias("edited"))
    for source, sketch in (("text", "own"), ("following", "next"), ("edited", "changed")):
        found = with_sketch(found, source, sketch)
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        _written("own").alias("fingerprint"), _written("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
        containment("own", "next").alias("held_in_next"))
