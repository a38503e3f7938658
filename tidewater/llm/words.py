"""Words of many texts at once, as arrays: the text kernels of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text worked on at a time; the arrays made from them take some twenty times as much.
SLICE_BYTES = 4 << 20

#: An odd multiplier that spreads 64-bit values.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct ones, a code for each word, and where each text begins.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = np.asarray(lists.offsets)
    flat = lists.flatten()
    full = np.asarray(pc.not_equal(flat, "").cast(pa.uint8())).astype(bool)
    before = np.concatenate([[0], np.cumsum(full)])
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), before[ends - ends[0]]


def slices(batches: Iterator[pa.RecordBatch], text_col: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `SLICE_BYTES` of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    return values ^ (values >> np.uint64(29))


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for a key that is not among the sorted `keys`."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words after lower-casing A-Z, each word's code, and where each text begins."""
    distinct, codes, begin = split_words(pc.ascii_lower(texts))
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct)), codes, begin


def shingle_sets(texts: pa.Array, width: int, levels: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's set of word shingles as sorted distinct 64-bit hashes, and where each set begins.

    A text of fewer than `width` words has one shingle of all its words; a text
    without words has none. `levels` has sorted word hashes and a number for each;
    third comes the sum of these numbers over every shingle's words.
    """
    hashes, codes, begin = word_hashes(texts)
    words = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    level = lookup(*levels, hashes)[codes] if levels and len(codes) else np.zeros(len(words), np.int64)
    rolled, summed = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
    for k in range(width):
        rolled[: len(words) - k] = mix(rolled[: len(words) - k] + words[k:])
        summed[: len(words) - k] += level[k:]
    sets, sums, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(len(begin), np.int64)
    for i in range(len(begin) - 1):
        start, stop = begin[i], begin[i + 1]
        if stop - start >= width:
            own, first = np.unique(rolled[start : stop - width + 1], return_index=True)
            sums.append(summed[start + first])
        elif stop > start:
            own = np.zeros(1, np.uint64)
            for word in words[start:stop]:
                own = mix(own + word)
            sums.append(level[start:stop].sum(keepdims=True))
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets), np.cumsum(sizes), np.concatenate(sums)
