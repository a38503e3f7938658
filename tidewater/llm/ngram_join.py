"""Near-duplicate texts by the Jaccard similarity of their word shingles, exactly.

Two texts whose sets overlap enough must share one of the first few shingles of
each set in any common order of shingles. With rare shingles first, almost only
similar texts meet, so texts are gathered by shared leading shingles. Inside a
gathering, a signature tree holds OR-combined bitmaps and size ranges, and a
dual traversal drops pairs of nodes that cannot overlap enough. Only bitmaps
travel that far; the texts that may still be similar follow and are compared
exactly. No similar pair can be lost; only links that join two texts
not yet connected are passed on, so a large group of copies yields a chain of
links rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import connected_components, groups, id_key, id_value, keep_rows, smallest_reached, stored, text_key
from tidewater.llm.words import lookup, mix, shingle_sets, slices, word_hashes

FANOUT = 8
#: Texts, and shingles of all texts, that one half of a gathering holds.
PART_TEXTS, PART_SHINGLES = 1000, 500_000
#: Frequent shingles, and frequent words, known to all tasks. More of them only save comparisons.
KNOWN_FREQUENT = 1 << 17
#: Rows of ids that are broadcast, some 20 MB; beyond them both sides are shuffled.
BROADCAST_ROWS = 250_000
#: Share of all words from which on a word counts as common.
COMMON_WORD = 1e-5


def _frequent(width: int, share: float):
    """Shingles in at least `share` of a batch's texts and words that are common in them, with their numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            values, _, _ = shingle_sets(batch.column(0), width)
            found, n = np.unique(values, return_counts=True)
            often = n >= max(4, share * batch.num_rows)
            words, codes, _ = word_hashes(batch.column(0))
            uses = np.bincount(codes, minlength=len(words))
            common = uses >= max(4, COMMON_WORD * len(codes))
            keys, numbers = np.concatenate([found[often], words[common]]), np.concatenate([n[often], uses[common]])
            is_word = np.arange(len(keys)) >= often.sum()
            yield pa.RecordBatch.from_arrays([pa.array(is_word), pa.array(keys.view(np.int64)), pa.array(numbers)], ["is_word", "item", "n"])

    return count


def _known(counts: DataFrame, is_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words or shingles, sorted, with their numbers."""
    top = counts.filter(F.col("is_word") == is_word).orderBy(F.desc("n"), "item").limit(KNOWN_FREQUENT).toArrow()
    items, n = top["item"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(items)
    return items[order], n[order]


def _leading(width: int, percent: int, shingles: tuple[np.ndarray, np.ndarray], words: tuple[np.ndarray, np.ndarray]):
    """Each text's set size, the set's fingerprint and bitmap, and its leading shingles.

    Shingles known to be frequent come last; the others are ordered by how common
    their words are.
    """
    levels = (words[0], np.log2(words[1] / words[1].min(initial=1 << 60) + 1).astype(np.int64) if len(words[1]) else words[1])

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            values, begin, order = shingle_sets(batch.column(2), width, levels)
            often = lookup(*shingles, values)
            order = np.where(often > 0, often + (1 << 32), order)
            second = mix(values + np.uint64(1))
            prints, firsts, bitmaps = [], [], []
            for start, stop in zip(begin[:-1], begin[1:], strict=True):
                own, n = values[start:stop], int(stop - start)
                prints.append(np.array([own.sum(), second[start:stop].sum()], np.uint64).tobytes())
                bitmaps.append(bitmap(own, bitmap_width(n)).tobytes())
                firsts.append(own[np.argsort(order[start:stop], kind="stable")][: n + 1 + (-n * percent) // 100].view(np.int64) if n else own.view(np.int64))
            lengths = np.cumsum([0, *map(len, firsts)], dtype=np.int32)
            flat = pa.array(np.concatenate([np.zeros(0, np.int64), *firsts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(begin)), pa.array(prints, pa.binary()), pa.array(bitmaps, pa.binary()), pa.ListArray.from_arrays(pa.array(lengths), flat)],
                ["key", "hash", "n", "print", "bits", "leading"],
            )

    return lead


def bitmap_width(n: int) -> int:
    """Bits for a set of n shingles: two each, rounded up to a power of two."""
    return 1 << max(6, (2 * n - 1).bit_length())


def bitmap(values: np.ndarray, width: int) -> np.ndarray:
    """A bit for each shingle by its last digits, so that OR of the halves gives the next smaller bitmap."""
    marks = np.zeros(width, bool)
    marks[(values & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(marks).view(np.uint64)


def candidate_pairs(bitmaps: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets that may be similar, from a dual traversal of their signature tree."""
    order = np.argsort(sizes, kind="stable")
    bitmap = bitmaps[order]
    small = large = sizes[order]
    spare = large - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)  # shingles beyond the bits they set
    levels = [(bitmap, small, large, spare)]
    while len(levels[-1][0]) > FANOUT:
        below, at = levels[-1], np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.bitwise_or.reduceat(below[0], at), np.minimum.reduceat(below[1], at), np.maximum.reduceat(below[2], at), np.maximum.reduceat(below[3], at)))
    n = len(levels[-1][0])
    pairs = np.stack(np.triu_indices(n, 0 if len(levels) > 1 else 1), axis=1)
    step = np.stack(np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"), axis=-1).reshape(-1, 2)
    for depth in range(len(levels) - 1, -1, -1):
        bitmap, small, large, spare = levels[depth]
        kept = []
        for chunk in np.array_split(pairs, max(1, len(pairs) * bitmap.shape[1] >> 20)):
            a, b = chunk[:, 0], chunk[:, 1]
            shared = np.bitwise_count(bitmap[a] & bitmap[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            shared = np.minimum(shared, np.minimum(large[a], large[b]))
            kept.append(chunk[(100 + percent) * shared >= percent * (small[a] + small[b])])
        pairs = np.concatenate(kept)
        if depth:
            pairs = (pairs[:, None, :] * FANOUT + step[None]).reshape(-1, 2)
            pairs = pairs[(pairs[:, 1] < len(levels[depth - 1][0])) & (pairs[:, 0] < len(levels[depth - 1][0])) & (pairs[:, 0] < pairs[:, 1] + (depth > 1))]
    return order[pairs]


def _near(percent: int):
    """Texts of a gathering that may be similar to another, with the smallest text that such pairs reach."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["block_key", "block_hash", "i", "j"]):
            n, bits = table["n"].to_numpy(), table["bits"].to_pylist()
            widths, pairs = np.fromiter(map(len, bits), np.int64, len(bits)), [np.zeros((0, 2), np.int64)]
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                above = np.flatnonzero((widths > width) & (n * percent <= 100 * n[own].max()))
                if len(own) + len(above) < 2:
                    continue
                rows = np.frombuffer(b"".join(bits[k] for k in own), np.uint64).reshape(len(own), -1)
                above, folded = above[np.argsort(widths[above], kind="stable")], [rows]
                for wide in np.unique(widths[above]):
                    parts = np.frombuffer(b"".join(bits[k] for k in above if widths[k] == wide), np.uint64)
                    folded.append(np.bitwise_or.reduce(parts.reshape(-1, wide // width, rows.shape[1]), axis=1))
                found = candidate_pairs(np.concatenate(folded), n[np.concatenate([own, above])], percent)
                pairs.append(np.concatenate([own, above])[found[(found < len(own)).any(axis=1)]])
            found = np.concatenate(pairs)
            least, at = smallest_reached(len(n), found), np.unique(found)
            key, own = table["key"].to_numpy(), table["hash"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(x[k]) for k in (least[at], at) for x in (key, own)], ["block_key", "block_hash", "key", "hash"])

    return near


def spanning_links(values: np.ndarray, begin: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all sets which any chain of similar pairs connects."""
    n, sizes = len(begin) - 1, np.diff(begin)
    width = bitmap_width(int(sizes.mean()))
    pairs = candidate_pairs(np.stack([bitmap(values[a:b], width) for a, b in zip(begin[:-1], begin[1:], strict=True)]), sizes, percent)
    if not len(pairs):
        return []
    both = np.concatenate([pairs, pairs[:, ::-1]])
    both = both[np.argsort(both[:, 0], kind="stable")]
    bound = np.searchsorted(both[:, 0], np.arange(n + 1))
    _, code, often = np.unique(values, return_inverse=True, return_counts=True)
    common = np.add.reduceat(np.append(often[code], 0), np.minimum(begin[:-1], len(values))) / np.maximum(sizes, 1)
    group, links = np.arange(n), []
    for i in np.argsort(-common, kind="stable"):  # what resembles most others first: it settles most pairs
        others = both[bound[i] : bound[i + 1], 1]
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        spans = np.concatenate([np.arange(begin[j], begin[j + 1]) for j in others])
        own = values[begin[i] : begin[i + 1]]
        at = np.minimum(np.searchsorted(own, values[spans]), len(own) - 1)
        shared = np.add.reduceat(own[at] == values[spans], np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)
        for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
            if group[i] != group[j]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def _links(width: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["block_key", "block_hash", "i", "j"]):
            key, own = table["key"].to_numpy(), table["hash"].to_numpy()
            values, begin, _ = shingle_sets(table["text"].combine_chunks(), width)
            found = np.array(spanning_links(values, begin, percent), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(x[found[:, k]]) for k in (0, 1) for x in (key, own)], ["a_key", "a_hash", "b_key", "b_hash"])

    return link


def _dealt(members: DataFrame, payload: str, sizes: DataFrame | None = None) -> DataFrame:
    """Members (block, node, n and a payload) sorted into tasks: a block, or a pair of a large block's parts."""
    parts = F.greatest(F.ceil(F.count("*") / PART_TEXTS), F.ceil(F.sum("n") / PART_SHINGLES)).cast("int").alias("parts")
    parts = (sizes or members).groupBy("block").agg(parts)
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tasks = members.join(parts, "block").select("block", "node", "n", payload, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    order = ["block_key", "block_hash", "i", "j"]
    tasks = tasks.select("node.*", F.col("block.key").alias("block_key"), F.col("block.hash").alias("block_hash"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "n", payload)
    return tasks.repartition(*order).sortWithinPartitions(*order)


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, frequent_share: float = 1 / 512) -> DataFrame:
    """For every row, its number of distinct shingles and the smallest id that links reach.

    Two texts link when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100. Words are what stands between ASCII
    white space, lower-cased A-Z. A text with fewer words counts as one shingle;
    an empty or null text has none and links with nothing. Rows that repeat an id
    are texts of their own; a row without an id sorts last. An empty table gives
    an empty result, other columns of `docs` are ignored.

    Returns doc_id, n_shingles, component_id, and key, hash and stays (true for
    one row's text in each component) for `keep_rows`.
    """
    texts = docs.select(id_key(id_col).alias("key"), text_key(text_col).alias("hash"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = texts.select("text").mapInArrow(_frequent(width, frequent_share), "is_word boolean, item long, n long")
    counts = stored(counts.groupBy("is_word", "item").agg(F.sum("n").alias("n")), "frequent")
    lead = _leading(width, percent, _known(counts, False), _known(counts, True))
    sets = texts.mapInArrow(lead, "key long, hash long, n long, print binary, bits binary, leading array<long>")
    sets = stored(sets, "sets")

    node = F.struct("key", "hash")
    distinct = stored(sets.filter("n > 0").groupBy("print", "n").agg(F.min(node).alias("node"), F.first("leading").alias("leading"), F.first("bits").alias("bits")), "distinct")
    postings = distinct.select("node", F.explode("leading").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("node").alias("block"), F.max("node").alias("last")).filter("block != last").select("shingle", "block")
    members = postings.join(shared, "shingle").select("block", "node").distinct().join(distinct.select("node", "n", "bits"), "node")
    near = _dealt(stored(members, "members"), "bits").mapInArrow(_near(percent), "block_key long, block_hash long, key long, hash long")
    near = near.distinct().select(F.struct(F.col("block_key").alias("key"), F.col("block_hash").alias("hash")).alias("block"), node.alias("node"))
    near = stored(near.join(distinct.select("node", "n"), "node"), "near")
    wanted = F.broadcast(near) if near.count() <= BROADCAST_ROWS else near
    alike = texts.select(node.alias("node"), "text").join(wanted, "node")
    links = _dealt(alike, "text", near).mapInArrow(_links(width, percent), "a_key long, a_hash long, b_key long, b_hash long")
    found = connected_components(links.select(F.struct(F.col("a_key").alias("key"), F.col("a_hash").alias("hash")).alias("a"), F.struct(F.col("b_key").alias("key"), F.col("b_hash").alias("hash")).alias("b")))

    classes = distinct.join(found, "node", "left").select("print", "n", F.coalesce("component", "node").alias("component"))
    rows = sets.select("key", "hash", "n", "print").join(classes, ["print", "n"], "left")
    component = F.coalesce("component", node)
    return rows.select(id_value(F.col("key")).alias("doc_id"), F.col("n").alias("n_shingles"), id_value(component["key"]).alias("component_id"), "key", "hash", (component == node).alias("stays"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one text of each group of similar texts, all columns unchanged; empty texts stay."""
    return keep_rows(docs, similar_texts(docs, id_col, text_col, width, percent).filter("stays"), id_col, text_col)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a similarity of 0.9 or more of their three-word shingles."""
    return similar_texts(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=90).select("doc_id", "n_shingles", "component_id")
