"""Remove long byte strings that an earlier document already holds.

Every byte covered by a `LENGTH`-byte string that also starts in a document with a smaller id goes.
Equal strings are found as repeated intervals of a suffix order, which is never sorted as a whole:

1. Each string is filed under its anchor, the stretch of `ANCHOR` bytes in it with the smallest
   hash. Equal strings have equal anchors, so strings under different anchors never need comparing.
   Neighbouring strings with one anchor form a window of text.
2. Each string also holds half a window's reach more on one side of its anchor. Anchors that occur
   once with that flank are set aside by a bitmap, which grows with the text up to a size that
   every task can hold; one that is too small lets more windows pass, never fewer.
3. The distinct windows are dealt into buckets by anchor. In a bucket, small shards of windows get
   their Burrows-Wheeler transforms, which are merged by refining their interleave: after step h
   it is sorted by the first h bytes, and rows that still share an interval have a common prefix of
   h bytes. After `LENGTH` steps the intervals are the groups of equal strings.
4. Each interval's smallest document id goes back to all occurrences of its windows.

Defined results: null text counts as empty; rows without a document id lose nothing and take nothing
from others; rows that share an id count as one document; an empty table gives an empty table; all
other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bytesets import Block, SubstringHash, blocks
from podium.llm.tables import attached, read, stored, unnested

LENGTH = 50
STARTS = 32
ANCHOR = LENGTH - STARTS + 1
FLANK = STARTS // 2
FILTER_BITS = 1 << 27
MOST_FILTER_BITS = 1 << 29
TEXT_PER_FILTER_BIT = 4
TEXT_PER_BUCKET = 1 << 20
WINDOWS_PER_SHARD = 2000
RUN = ["code", "anchor", "begin", "end", "holder"]
_PLACE = np.uint64((1 << 28) - 1)


class Windows:
    """Windows of a block: anchor hash, first and last string start, and document of each.

    `before` and `after` are hashes of the anchor together with `FLANK` bytes on that side. Each
    string reaches that far on one side or the other. `has_before` and `has_after` tell whether
    any string of the window does."""

    def __init__(self, block: Block):
        size = max(0, len(block.data) - ANCHOR + 1)
        digest, at = SubstringHash(block.data), np.arange(size)
        anchors = digest(at, at + ANCHOR)
        least, reach = (anchors & ~_PLACE) | at.astype(np.uint64), 1
        while reach < STARTS:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        place = (least & _PLACE).astype(np.int64)
        starts = np.arange(len(place))
        rows = block.row_of(starts)
        fits = starts + LENGTH <= block.offsets[rows + 1]
        place[~fits] = -1 - rows[~fits]
        edge = np.flatnonzero(np.diff(place, prepend=-size - 9, append=-size - 9))
        first, last = edge[:-1], edge[1:] - 1
        own = fits[first]
        self.first, self.last = first[own], last[own]
        self.rows, self.place = rows[self.first], place[self.first]
        self.anchors = anchors[self.place]
        left, right = self.place - FLANK, self.place + ANCHOR + FLANK
        self.has_before, self.has_after = left >= self.first, right <= self.last + LENGTH
        self.before = digest(np.maximum(left, 0), self.place + ANCHOR)
        self.after = digest(self.place, np.minimum(right, len(block.data)))

    def only(self, before: np.ndarray, after: np.ndarray) -> None:
        """Keep the strings that reach over a side chosen for their window."""
        before, after = before & self.has_before, after & self.has_after
        self.first = np.where(before, self.first, np.maximum(self.first, self.place - FLANK + 1))
        self.last = np.where(after, self.last, np.minimum(self.last, self.place - FLANK))
        own = before | after
        for name in ("first", "last", "rows", "anchors"):
            setattr(self, name, getattr(self, name)[own])


class FlankFilter:
    """Bitmap of `size` bits with two for each flanked anchor that occurs more than once. It is cut
    into 2^`bits` segments, each of which one task fills before `bitmap` joins them."""

    def __init__(self, bits: int, size: int):
        self.bits = bits
        self.segment = size >> bits
        self.bitmap = np.zeros(0, np.uint8)

    def parts(self, flanked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment, and the 32 bits that tell hashes of one segment apart."""
        return ((flanked >> np.uint64(64 - self.bits)).astype(np.int64),
                flanked & np.uint64((1 << 32) - 1))

    def places(self, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.uint64(self.segment)
        return ((short % size).astype(np.int64),
                ((short * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)) % size).astype(np.int64))

    def filled(self, short: np.ndarray) -> bytes:
        segment = np.zeros(self.segment, bool)
        for place in self.places(short):
            segment[place] = True
        return np.packbits(segment).tobytes()

    def has(self, flanked: np.ndarray) -> np.ndarray:
        segment, short = self.parts(flanked)
        found = np.ones(len(short), bool)
        for place in self.places(short):
            bit = segment * self.segment + place
            found &= (self.bitmap[bit >> 3] >> (7 - (bit & 7))) & 1 == 1
        return found


def filter_size(text: int) -> int:
    """Bits of the filter for so many bytes of text, a power of two."""
    size = FILTER_BITS
    while size < MOST_FILTER_BITS and size * TEXT_PER_FILTER_BIT < text:
        size *= 2
    return size


def repeated_flanks(docs: DataFrame, bits: int, size: int = FILTER_BITS) -> FlankFilter:
    """Filter of the flanked anchors that occur twice or more. They travel as packed numbers. The
    segments are filled side by side and stored; only their bits are read one after another."""
    found = FlankFilter(bits, size)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                own = Windows(block)
                flanked = np.sort(np.concatenate(
                    [own.before[own.has_before], own.after[own.has_after]]))
                segment, short = found.parts(flanked)
                some, first = np.unique(segment, return_index=True)
                data = np.split(short.astype(np.uint32), first[1:])[:len(some)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array([x.tobytes() for x in data], pa.binary())],
                    ["segment", "data"])

    def merged(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = b"".join(x for b in batches for x in b.column("data").to_pylist())
        short, seen = np.unique(np.frombuffer(data, np.uint32), return_counts=True)
        repeated = short[seen > 1].astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()]), pa.array([found.filled(repeated)])], ["segment", "data"])

    schema = "segment long, data binary"
    segments = stored(docs.select("text").mapInArrow(packed, schema).groupBy("segment")
                      .applyInArrow(merged, schema), "repeated-flanks")
    bitmap, width = np.zeros(size // 8, np.uint8), found.segment // 8
    for row in segments.toLocalIterator():
        bitmap[row["segment"] * width:][:width] = np.frombuffer(row["data"], np.uint8)
    found.bitmap = bitmap
    return found


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[index])])


def _cut(ids: np.ndarray, texts: pa.Array, repeated: FlankFilter) -> Iterator[pa.RecordBatch]:
    """(doc, start, anchor, window) of the windows that may hold repeated strings."""
    for block in blocks(texts):
        own = Windows(block)
        own.only(repeated.has(own.before), repeated.has(own.after))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[block.first_row + own.rows]), pa.array(own.first - block.offsets[own.rows]),
             pa.array(own.anchors.view(np.int64)),
             _slices(block.data, own.first, own.last + LENGTH)], ["doc", "start", "anchor", "window"])


def occurrences(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Every place of a window that may hold repeated strings."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut(batch.column(0).to_numpy(), batch.column(1), shared.value)
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(cut, "doc long, start long, anchor long, window binary")


def distinct_windows(docs: DataFrame, shared: Broadcast, buckets: int) -> DataFrame:
    """Distinct windows with the first and last document holding each, those of a bucket together.
    Equal windows of a batch are combined before the only shuffle."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_cut(batch.column(0).to_numpy(), batch.column(1), shared.value))
            if found:
                yield from (pa.Table.from_batches(found).group_by(["anchor", "window"])
                            .aggregate([("doc", "min"), ("doc", "max")])
                            .select(["anchor", "window", "doc_min", "doc_max"]).to_batches())
            del found
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return (docs.mapInArrow(cut, "anchor long, window binary, doc_min long, doc_max long")
            .withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
            .repartition("bucket").groupBy("bucket", "anchor", "window")
            .agg(F.min("doc_min").alias("first_doc"), F.max("doc_max").alias("last_doc"))
            .withColumn("code", F.xxhash64("window")))


class Shard:
    """Burrows-Wheeler transform of some windows, each with an end mark of its own.

    `text` is the byte before each suffix (0: the end mark), `back` the row of the suffix that
    is one byte longer, and `places` where each suffix starts."""

    def __init__(self, flat: np.ndarray, ends: np.ndarray):
        wide = int(np.diff(ends, prepend=-1).max())
        padded = np.concatenate([flat, np.zeros(wide, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, wide)[:len(flat)].copy()
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(flat))
        rows[np.arange(wide)[None, :] >= left[:, None]] = 0
        self.places = np.argsort(rows.view(f"S{wide}").ravel(), kind="stable")
        self.text = np.concatenate([[np.uint8(0)], flat[:-1]])[self.places]
        self.back = np.empty(len(flat), np.int64)
        self.back[np.argsort(self.text, kind="stable")] = np.arange(len(flat))


def repeated_intervals(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' transforms by refining their interleave `length` times. Gives the rows in
    merged order, and for each its interval: rows of one interval share `length` bytes."""
    sizes = np.array([len(s.text) for s in shards])
    base = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    text = np.concatenate([s.text for s in shards])
    back = np.concatenate([s.back + b for s, b in zip(shards, base)]).astype(np.int32)
    marks = np.concatenate([b + np.arange((s.text == 0).sum()) for s, b in zip(shards, base)])
    order, interval = np.arange(len(text), dtype=np.int32), np.zeros(len(text), np.int32)
    for _ in range(length):
        before = text[order]
        moved = np.argsort(before, kind="stable")
        before, interval = before[moved], interval[moved]
        order = back[order[moved]]
        order[:len(marks)] = marks
        edge = np.ones(len(text), bool)
        edge[1:] = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1]) | (before[1:] == 0)
        interval = np.cumsum(edge, dtype=np.int32) - 1
    return order, interval


def first_holders(texts: list[bytes], first_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string start in the windows, end to end: the window, and the smallest document id
    among all windows that hold an equal string."""
    shards, window, offset = [], [], []
    for k in range(0, len(texts), WINDOWS_PER_SHARD):
        some = texts[k:k + WINDOWS_PER_SHARD]
        sizes = np.array([len(t) + 1 for t in some])
        ends = np.cumsum(sizes) - 1
        # UTF-8 has no byte 255, so adding one keeps 0 free for the end mark
        flat = np.frombuffer(b"\xff".join(some) + b"\xff", np.uint8) + np.uint8(1)
        shard = Shard(flat, ends)
        own = np.repeat(np.arange(len(some)), sizes)
        window.append(own[shard.places] + k)
        offset.append((shard.places - (ends - sizes + 1)[own[shard.places]]))
        shards.append(shard)
    order, interval = repeated_intervals(shards, LENGTH)
    window, offset = np.concatenate(window)[order], np.concatenate(offset)[order]
    lengths = np.array([len(t) for t in texts])
    starts = offset + LENGTH <= lengths[window]
    window, offset, interval = window[starts], offset[starts], interval[starts]
    least = np.full(int(interval.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, interval, first_doc[window])
    place = np.lexsort((offset, window))
    return window[place], least[interval][place]


def _holders(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts with one first holder, for the windows of a bucket. A window that is
    alone under its anchor is the same wherever it occurs, so it is one run."""
    table = pa.Table.from_batches(list(batches))
    anchor, code = table["anchor"].to_numpy(), table["code"].to_numpy()
    first_doc, last_doc = table["first_doc"].to_numpy(), table["last_doc"].to_numpy()
    _, group, count = np.unique(anchor, return_inverse=True, return_counts=True)
    alone = np.flatnonzero((count[group] == 1) & (first_doc < last_doc))
    sizes = pa.compute.binary_length(table["window"]).to_numpy()
    yield pa.RecordBatch.from_arrays(
        [pa.array(code[alone]), pa.array(anchor[alone]), pa.array(np.zeros(len(alone), np.int64)),
         pa.array(sizes[alone].astype(np.int64)), pa.array(first_doc[alone])], RUN)
    several = np.flatnonzero(count[group] > 1)
    if not len(several):
        return
    window, holder = first_holders(table["window"].take(several).to_pylist(), first_doc[several])
    edge = np.flatnonzero(np.concatenate(
        [[True], (window[1:] != window[:-1]) | (holder[1:] != holder[:-1]), [True]]))
    begin, end = edge[:-1], edge[1:] - 1
    base, own = np.searchsorted(window, window[begin]), several[window[begin]]
    use = holder[begin] < last_doc[own]
    begin, end, base, own = begin[use], end[use], base[use], own[use]
    yield pa.RecordBatch.from_arrays(
        [pa.array(code[own]), pa.array(anchor[own]), pa.array(begin - base),
         pa.array(end - base + LENGTH), pa.array(holder[begin])], RUN)


def _joined(spans: pa.Array) -> pa.Array:
    """Ranges that overlap or touch become one, in ascending order."""
    rows = []
    for own in spans:
        begin, end = (own.values.field(k).to_numpy() for k in ("begin", "end"))
        order = np.argsort(begin)
        begin, end = begin[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(begin[1:] > end[:-1]) + 1
        rows.append([{"begin": a, "end": b} for a, b in zip(
            begin[[0, *new]].tolist(), end[[*(new - 1), -1]].tolist())])
    return pa.array(rows, pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the maximal byte ranges of each document that earlier documents hold.
    Windows are cut from the texts twice, which costs less than keeping them."""
    size = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("text")).first()
    bits = max(6, min(16, (size["n"] // 2000).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(
        repeated_flanks(docs, bits, filter_size(size["text"] or 0)))
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    holders = (distinct_windows(known, shared, 1 + (size["text"] or 0) // TEXT_PER_BUCKET)
               .groupBy("bucket")
               .applyInArrow(_holders, "code long, anchor long, begin long, end long, holder long"))
    # 96 bits tell windows apart: the hash of the window and a short one of its anchor
    window = [F.col("code"), F.hash("anchor").alias("check")]
    found = occurrences(known, shared).withColumn("code", F.xxhash64("window"))
    return (found.select("doc", "start", *window)
            .join(holders.select(*window, "begin", "end", "holder"), ["code", "check"])
            .where("holder < doc")
            .groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct(
                (F.col("start") + F.col("begin")).alias("begin"),
                (F.col("start") + F.col("end")).alias("end"))).alias("spans"))
            .select("doc_id", F.arrow_udf(_joined, "array<struct<begin:bigint,end:bigint>>")("spans")
                    .alias("spans")))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Add `substring_dedup`: n_bytes, n_removed, n_spans (maximal removed runs) and `kept`, the
    remaining bytes, which need not be whole characters."""
    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        sizes, kept = np.zeros((3, len(texts)), np.int64), []
        for k, (text, own) in enumerate(zip(texts.cast(pa.binary()), spans)):
            data = text.as_py() or b""
            ranges = own.as_py() or []
            edges = [0, *(edge for r in ranges for edge in (r["begin"], r["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes[:, k] = len(data), len(data) - len(kept[-1]), len(ranges)
        found = pa.StructArray.from_arrays([*map(pa.array, sizes), pa.array(kept, pa.binary())],
                                           ["n_bytes", "n_removed", "n_spans", "kept"])
        del kept
        pa.default_memory_pool().release_unused()
        return found

    done = (attached(docs, repeated_spans(docs))
            .select("doc", cut("doc.text", "spans").alias("found")))
    return unnested(done, docs, substring_dedup=F.col("found"))


def dedup_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs and the digest of what stays."""
    docs = drop_repeated_strings(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "substring_dedup.n_bytes", "substring_dedup.n_removed",
                       "substring_dedup.n_spans",
                       F.sha2("substring_dedup.kept", 256).alias("kept_sha256"))
