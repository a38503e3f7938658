"""Passages that occur more than once in a corpus, found exactly and removed everywhere.

A passage is any string of `length` bytes. Each is filed under the smallest hash
of the short strings inside it, its anchor, so equal passages meet under equal
anchors wherever they stand. Neighbouring passages share an anchor and travel
as one segment of text. Segments with one anchor and different texts are
compared in shards: a suffix array, sorted by doubling the compared length,
brings equal passages together, and common prefixes of its neighbours tell them
from similar ones. Where an anchor fills several shards, sorted digests of
their passages are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import groups, id_key, id_value, stored, text_key
from tidewater.llm.words import mix, slices

#: Bytes of the strings that anchors are chosen from; a power of two, at most the length of a passage.
ANCHOR = 32
#: Bytes of segments that one suffix array holds, about.
SHARD_BYTES = 1 << 20


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each begins."""
    lengths = np.asarray(pc.binary_length(texts)).astype(np.int64)
    return np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8), np.concatenate([[0], np.cumsum(lengths)])


def segments_of(data: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with the same anchor: the anchor's hash, and where the run's text starts and stops."""
    hashes = mix(data.astype(np.uint64) + np.uint64(1))
    step = 1
    while step < ANCHOR:
        hashes = mix(hashes[:-step] * np.uint64(3) + hashes[step:])
        step *= 2
    width, place = length - ANCHOR + 1, np.arange(len(hashes), dtype=np.uint64)
    least, step = (hashes & np.uint64(0xFFFFFFFF << 32)) | place, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    within = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(begin)
    np.add.at(within, begin[:-1][sizes >= length], 1)
    np.add.at(within, begin[1:][sizes >= length] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(within[:-1]) > 0)
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1)]))
    return hashes[anchor[new]], at[new], at[np.append(new[1:], len(at)) - 1] + length


def _segments(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            data, begin = _joined(batch.column(2))
            if np.diff(begin).max(initial=0) < length:
                continue
            anchor, start, stop = segments_of(data, begin, length)
            view, own = memoryview(data), np.searchsorted(begin, start, side="right") - 1
            prints = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), stop.tolist(), strict=True)), np.uint64, len(start))
            key, text = (np.asarray(batch.column(i))[own] for i in (0, 1))
            values = [key, text, anchor.view(np.int64), prints.view(np.int64), start - begin[own], stop - start]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["key", "hash", "anchor", "print", "start", "size"])

    return find


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Where every suffix begins, in the order of the suffixes; codes are below 512."""
    n = len(codes)
    padded, key = np.concatenate([codes, np.zeros(7, codes.dtype)]).astype(np.int64), np.zeros(n, np.int64)
    for k in range(7):
        key = key << 9 | padded[k : k + n]
    order, rank, compared = np.argsort(key, kind="stable"), np.zeros(n, np.int64), 7
    at = np.arange(n)  # places in the order that are not settled
    key = key[order]
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at)))
        rank[order[at]] = np.repeat(at[first], size)
        at = at[np.repeat(size > 1, size)]
        if not len(at):
            return order
        suffix = order[at]
        follow = suffix + compared
        key = rank[suffix] << 32 | np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, 0)
        sort = np.argsort(key, kind="stable")
        order[at], key, compared = suffix[sort], key[sort], 2 * compared


def repeated_passages(codes: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """Whether the next `length` codes also begin elsewhere, for every place; texts begin at `begin` and end with a 0.

    Kasai's rule gives common prefixes of neighbouring suffixes: a suffix shares
    at most one code less than the one that starts before it did. All texts are
    followed side by side.
    """
    order = suffix_order(codes)
    before = np.full(len(codes), -1)
    before[order[1:]] = order[:-1]
    repeated, shared = np.zeros(len(codes), bool), np.zeros(len(begin), np.int64)
    sizes = np.diff(np.append(begin, len(codes)))
    longest = np.argsort(-sizes, kind="stable")
    begin, sizes = begin[longest], sizes[longest]
    for step in range(int(sizes.max(initial=0))):
        at = begin[: np.searchsorted(-sizes, -step)] + step
        other, common = before[at], np.maximum(shared[: len(at)] - 1, 0)
        common[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (common < length))
        while len(going):
            own = codes[at[going] + common[going]]
            going = going[(own > 0) & (own == codes[other[going] + common[going]])]
            common[going] += 1
            going = going[common[going] < length]
        shared[: len(at)] = common
        full = common >= length
        repeated[at[full]] = repeated[other[full]] = True
    return repeated


def _spans(marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last bytes of the runs of marked passages."""
    edge = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    return np.flatnonzero(edge > 0), np.flatnonzero(edge < 0) + length - 1


def _compared(length: int):
    """Repeated stretches of each segment; for an anchor in several shards, digests of its passages instead."""
    names = ["anchor", "print", "start", "stop", "bucket", "digests", "places"]

    def shard(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(tables)
        texts, parts = table["text"].to_pylist(), table["parts"].to_numpy()
        anchors, prints, copies = (table[c].to_numpy() for c in ("anchor", "print", "copies"))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        begin = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
        codes[begin[1:] - 1] = 0
        found, rows = repeated_passages(codes, begin[:-1], length), []
        for i, text in enumerate(texts):
            marks = found[begin[i] : begin[i + 1] - length] | (copies[i] > 1)
            rows += [(anchors[i], prints[i], int(a), int(b), None, None, None) for a, b in zip(*_spans(marks, length), strict=True)]
            if parts[i] > 1:
                digests = np.fromiter((xxhash.xxh3_64_intdigest(text[k : k + length]) for k in range(len(marks))), np.uint64, len(marks))
                order = np.argsort(digests)
                bucket = (digests[order] >> np.uint64(32)) * np.uint64(parts[i]) >> np.uint64(32)
                for b in np.unique(bucket):
                    own = order[bucket == b]
                    rows.append((anchors[i], prints[i], None, None, int(b), digests[own].tobytes(), own.astype(np.int32).tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()], strict=True)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in groups(batches, ["anchor", "part"]):
            held.append(table)
            size += pc.sum(pc.binary_length(table["text"])).as_py()
            if size > SHARD_BYTES:
                yield from shard(held)
                held, size = [], 0
        if held:
            yield from shard(held)

    return compare


def _merged_shards(length: int):
    """Passages found in more than one segment, from sorted digests of all shards."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["anchor", "bucket"]):
            runs = [np.frombuffer(d, np.uint64) for d in table["digests"].to_pylist()]
            merged = np.sort(np.concatenate(runs), kind="stable")
            anchors, prints, starts = [], [], []
            for i, (own, places) in enumerate(zip(runs, table["places"].to_pylist(), strict=True)):
                often = np.searchsorted(merged, own, side="right") - np.searchsorted(merged, own, side="left") > 1
                starts.append(np.frombuffer(places, np.int32)[often])
                anchors.append(np.full(len(starts[-1]), table["anchor"][i].as_py()))
                prints.append(np.full(len(starts[-1]), table["print"][i].as_py()))
            start = np.concatenate(starts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.concatenate(anchors), np.concatenate(prints), start, start + np.int32(length))], ["anchor", "print", "start", "stop"])

    return merge


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the given spans of bytes."""
    for batch in batches:
        rests, runs = [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            text, kept, end = text.as_buffer(), [], 0
            pairs = zip(*(spans.values.field(i).to_pylist() for i in (0, 1)), strict=True) if spans.is_valid else ()
            for start, stop in sorted(pairs):
                if start > end or not kept:
                    kept.append(text[end:start])
                end = max(end, stop)
            runs.append(len(kept))
            rests.append(b"".join([*kept, text[end:]]))
        rests, size = pa.array(rests, pa.binary()), pc.binary_length(batch.column(1)).cast(pa.int64())
        digests = pa.array([hashlib.sha256(rest.as_buffer()).hexdigest() for rest in rests], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), size, pc.subtract(size, pc.binary_length(rests)), pa.array(runs, pa.int64()), digests, rests],
            ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Every text without the bytes of passages that begin anywhere else too.

    A passage is any `length` bytes of a text in UTF-8, and each of its copies
    goes, the first one included; copies may overlap or stand in one text. A
    null text is empty. Rows that repeat an id are texts of their own, so equal
    ones of `length` bytes or more lose everything. An empty table gives an empty
    result, and other columns of `docs` are ignored. Cuts can fall inside a
    character, so the kept bytes are binary.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and kept.
    """
    texts = docs.select(id_key(id_col).alias("key"), text_key(text_col).alias("hash"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    segment, node = ["anchor", "print"], ["key", "hash"]
    placed = stored(texts.mapInArrow(_segments(length), "key long, hash long, anchor long, print long, start long, size long"), "segments")
    first = F.min(F.struct("key", "hash", "start", "size")).alias("first")
    kinds = stored(placed.groupBy(*segment).agg(F.count("*").alias("copies"), first), "kinds")
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("first.size").alias("bytes")).filter("kinds > 1")
    shared = shared.select("anchor", F.ceil(F.col("bytes") / (4 * SHARD_BYTES)).cast("int").alias("parts"))

    open_kinds = kinds.join(shared, "anchor").select("first.*", *segment, "copies", "parts")
    part = F.pmod("print", "parts").cast("int").alias("part")
    cut = F.substring("text", F.col("start").cast("int") + 1, F.col("size").cast("int")).alias("text")
    shards = texts.join(open_kinds, node).select(*segment, "copies", "parts", part, cut)
    shards = shards.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    compared = stored(shards.mapInArrow(_compared(length), "anchor long, print long, start int, stop int, bucket int, digests binary, places binary"), "compared")
    across = compared.filter("bucket IS NOT NULL").select(*segment, "bucket", "digests", "places").repartition("anchor", "bucket").sortWithinPartitions("anchor", "bucket")
    across = across.mapInArrow(_merged_shards(length), "anchor long, print long, start int, stop int")
    whole = kinds.filter("copies > 1").select(*segment, F.lit(0).alias("start"), F.col("first.size").cast("int").alias("stop"))
    spans = whole.unionByName(compared.filter("bucket IS NULL").select(*segment, "start", "stop")).unionByName(across)
    spans = stored(spans.groupBy(*segment).agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")

    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["stop"] + F.col("start")).alias("stop")))
    cuts = placed.join(spans, segment).select(*node, moved.alias("spans")).groupBy(*node).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    left = texts.join(cuts, node, "left").select("key", "text", "spans")
    kept = left.mapInArrow(_without, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return kept.select(id_value(F.col("key")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is passages of 200 bytes that occur elsewhere too, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("kept")
