"""Phrases whose words occur together far more often than apart, counted without loss.

Texts are turned into numbers of frequent words, slice by slice. Runs of word
numbers are packed and permuted, invertibly, into a quotient and a full
remainder. Each slice sends one sorted run of remainders and counters per
quotient, and runs of one quotient are merged. Nothing is lost on the way, since
the permutation is undone at the end. Only phrases of frequent words and
frequent word pairs are counted, because no other phrase can be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import lower_ascii, stored
from tidewater.llm.words import mix, slices
from tidewater.operators.sequence import with_sequence

#: Characters that end a piece of text; no phrase crosses them.
BREAKS = ".,;:!?\n\x0b\x0c\r"
#: Different phrases that a quotient's merged run holds on average, at most.
RUN = 1 << 21
#: Bits of a quotient, at least; more only where runs would exceed `RUN`.
QUOTIENT_BITS = 11
#: Bits of the fixed-size map that tells which word pairs may be frequent.
PAIR_BITS = 26


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts and language: its words, how often each occurs, and the texts as numbers, 0 at a break."""
    made = TaskContext.get().partitionId() << 33
    for batch in slices(batches, 1):
        for lang in pc.unique(batch.column(0)):
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            spaced = pc.replace_substring(pc.binary_join_element_wise(texts, "", "."), ".", " . ")
            tokens = pc.ascii_split_whitespace(spaced).flatten()
            tokens = tokens.filter(pc.not_equal(tokens, "")).dictionary_encode()
            end = tokens.dictionary.index(".").as_py()
            code = np.arange(1, len(tokens.dictionary) + 1, dtype=np.int32)
            code[end:] -= 1
            code[end] = 0
            codes = code[np.asarray(tokens.indices)]
            words = tokens.dictionary.filter(pc.not_equal(tokens.dictionary, "."))
            found = np.bincount(codes, minlength=len(words) + 1)[1:]
            yield pa.RecordBatch.from_pylist(
                [{"slice": made, "lang": lang.as_py(), "words": words, "counts": found, "n": int(found.sum()), "codes": codes.tobytes()}],
                pa.schema({"slice": pa.int64(), "lang": pa.string(), "words": pa.list_(pa.string()), "counts": pa.list_(pa.int64()), "n": pa.int64(), "codes": pa.binary()}),
            )
            made += 1


def _renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices with the vocabulary's numbers in place of their own, 0 for words outside it."""
    for batch in batches:
        for codes, known in zip(batch.column(0), batch.column(1), strict=True):
            codes, known = np.frombuffer(codes.as_py(), np.int32), known.values
            number = np.zeros(int(codes.max()) + 1, np.uint32)
            number[np.asarray(known.field("code")) + 1] = np.asarray(known.field("number"))
            yield pa.RecordBatch.from_arrays([pa.array([number[codes].tobytes()], pa.binary())], ["numbers"])


def permuted(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread pairs of `bits`-wide halves evenly over all such pairs, each to a place of its own."""
    mask = np.uint64((1 << bits) - 1)
    for _ in range(2):
        left = left ^ (mix(right + np.uint64(1)) & mask)
        right = right ^ (mix(left + np.uint64(1)) & mask)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo `permuted`."""
    mask = np.uint64((1 << bits) - 1)
    for _ in range(2):
        right = right ^ (mix(left + np.uint64(1)) & mask)
        left = left ^ (mix(right + np.uint64(1)) & mask)
    return left, right


def _pair_place(left: np.ndarray) -> np.ndarray:
    return mix(left) >> np.uint64(64 - PAIR_BITS)


def _phrases(numbers: np.ndarray, lengths: tuple[int, ...], bits: int, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Every run of so many words without a gap, packed into halves of two words each."""
    ids = np.concatenate([numbers, np.zeros(4, np.uint32)]).astype(np.uint64)
    two = (ids[:-1] << np.uint64(bits)) | ids[1:]
    joined = (ids[:-1] > 0) & (ids[1:] > 0)
    if pairs is not None:
        place = _pair_place(two)
        joined &= (pairs[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    left, right = [], []
    for n in lengths:
        full = joined[: len(numbers)]
        for k in range(1, n - 1):
            full = full & joined[k : k + len(numbers)]
        at = np.flatnonzero(full)
        left.append(two[at])
        right.append(np.zeros(len(at), np.uint64) if n == 2 else ids[at + 2] << np.uint64(bits) if n == 3 else two[at + 2])
    return np.concatenate(left), np.concatenate(right)


def _summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct halves with their summed counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])) if len(left) else order
    total = np.diff(np.append(first, len(left))) if counts is None else np.add.reduceat(counts[order], first) if len(left) else counts
    return left[first], right[first], total


def _bytes(values: np.ndarray, width: int) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width]


def _values(data: np.ndarray) -> np.ndarray:
    return np.pad(data, ((0, 0), (0, 8 - data.shape[1]))).view(np.uint64).ravel()


def _filters(lengths: tuple[int, ...], bits: int, quotient_bits: int, pairs: np.ndarray | None):
    """Each slice's counting quotient filter: per quotient a run of sorted remainders, and their counters."""
    half, low = 2 * bits, 2 * bits - quotient_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers in batch.column(0):
                left, right, n = _summed(*permuted(*_phrases(np.frombuffer(numbers.as_py(), np.uint32), lengths, bits, pairs), half))
                quotient = left >> np.uint64(low)
                data = np.hstack([_bytes(left & np.uint64((1 << low) - 1), -(-low // 8)), _bytes(right, -(-half // 8))])
                begin = np.flatnonzero(np.concatenate([[True], quotient[1:] != quotient[:-1]])) if len(left) else np.zeros(0, np.int64)
                ends = np.append(begin, len(left))
                runs = [
                    pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(values)])
                    for values, width in ((data.tobytes(), data.shape[1]), (n.astype(np.uint32).tobytes(), 4))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(quotient[begin].astype(np.int64)), *runs], ["quotient", "remainders", "counts"])

    return count


def _merged(bits: int, quotient_bits: int, least: int):
    """Frequent phrases, from the runs of all slices sorted by quotient."""
    half, low = 2 * bits, 2 * bits - quotient_bits
    widths = -(-low // 8), -(-half // 8)

    def summed(quotient: int, remainders: list[bytes], counts: list[bytes], before):
        data = np.frombuffer(b"".join(remainders), np.uint8).reshape(-1, sum(widths))
        left = _values(data[:, : widths[0]]) | np.uint64(quotient << low)
        made = left, _values(data[:, widths[0] :]), np.frombuffer(b"".join(counts), np.uint32).astype(np.int64)
        return _summed(*(np.concatenate(x) for x in zip(before, made, strict=True)) if before else made)

    def phrases(left, right, n) -> pa.RecordBatch:
        often, mask = n >= least, np.uint64((1 << bits) - 1)
        left, right = restored(left[often], right[often], half)
        parts = [x.astype(np.int64) for v in (left, right) for x in (v >> np.uint64(bits), v & mask)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*parts, n[often])], ["w1", "w2", "w3", "w4", "a"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, remainders, counts, size, before = None, [], [], 0, None
        for batch in batches:
            for quotient, data, n in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if quotient != at or size > RUN:
                    if remainders:
                        before = summed(at, remainders, counts, before)
                    if quotient != at and before:
                        yield phrases(*before)
                        before = None
                    at, remainders, counts, size = quotient, [], [], 0
                remainders.append(data)
                counts.append(n)
                size += len(n) // 4
        if remainders:
            yield phrases(*summed(at, remainders, counts, before))

    return merge


def _count(numbers: DataFrame, lengths: tuple[int, ...], words: int, vocabulary: int, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of these lengths with at least `least` occurrences, as lists of word numbers."""
    bits = max(1, int(vocabulary).bit_length())
    quotient_bits = min(2 * bits, 31, max(QUOTIENT_BITS, (words * len(lengths) // RUN).bit_length()))
    runs = numbers.mapInArrow(_filters(lengths, bits, quotient_bits, pairs), "quotient long, remainders binary, counts binary")
    runs = runs.repartition("quotient").sortWithinPartitions("quotient")
    found = runs.mapInArrow(_merged(bits, quotient_bits, least), "w1 long, w2 long, w3 long, w4 long, a long")
    return found.select(F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w > 0).alias("phrase"), "a")


def _pair_map(pairs: DataFrame, vocabulary: int) -> np.ndarray:
    """A bit for every frequent pair, at its place in a map of fixed size; some other pairs share these places."""
    bits = max(1, int(vocabulary).bit_length())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(1 << PAIR_BITS, bool)
        for batch in batches:
            first, second = (np.asarray(batch.column(i)).astype(np.uint64) for i in (0, 1))
            marks[_pair_place((first << np.uint64(bits)) | second)] = True
        at = np.flatnonzero(marks)
        yield pa.RecordBatch.from_arrays([pa.array(at >> 3), pa.array(1 << (at & 7))], ["byte", "bit"])

    pairs = pairs.select(F.get("phrase", 0), F.get("phrase", 1)).coalesce(32)
    found = pairs.mapInArrow(place, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").cast("short").alias("bits")).toArrow()
    made = np.zeros(1 << (PAIR_BITS - 3), np.uint8)
    made[np.asarray(found["byte"])] = np.asarray(found["bits"])
    return made


def _cut(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.slice(phrase, start, length)


def phrase_scores(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, inside_percent: int = 80) -> DataFrame:
    """Phrases of two to four words with at least `least` occurrences in a language, and how strongly they hold together.

    Words are lower-cased A-Z and stand between blanks and tabs; no phrase
    crosses a text's end, a line end or one of `.,;:!?`. A phrase cut in two
    scores 2,000,000 a / (l + r), rounded down, from its own occurrences and its
    parts'; the cut with the lowest score counts, the first of equal ones. A
    phrase is left out if a longer one around it has `inside_percent` of its
    occurrences or more.

    A null text is empty, a null language is `und`, repeated rows count each
    time, other columns are ignored, and an empty table gives an empty result.
    Languages may be uneven and texts long: words are counted in slices. There
    can be up to 2**32 frequent words.

    Returns lang, phrase, a, l, r, n (words of the language) and score.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.translate(lower_ascii(F.col(text_col)), BREAKS, "." * len(BREAKS)).alias("text"))
    parts = stored(texts.mapInArrow(_numbered, "slice long, lang string, words array<string>, counts array<long>, n long, codes binary"), "slices")
    totals = parts.groupBy("lang").agg(F.sum("n").alias("n"))
    each = parts.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("a"))
    frequent = stored(with_sequence(each.filter(F.col("a") >= least), "number"), "vocabulary")
    vocabulary, words = frequent.count(), parts.agg(F.sum("n")).first()[0] or 0

    known = parts.select("slice", "lang", F.posexplode("words").alias("code", "word")).join(frequent, ["lang", "word"])
    known = known.groupBy("slice").agg(F.collect_list(F.struct("code", "number")).alias("known"))
    numbers = stored(parts.select("slice", "codes").join(known, "slice").select("codes", "known").mapInArrow(_renumbered, "numbers binary"), "numbers")
    pairs = stored(_count(numbers, (2,), words, vocabulary, least), "pairs")
    longer = stored(_count(numbers, (3, 4), words, vocabulary, least, _pair_map(pairs, vocabulary)), "phrases")

    phrases = pairs.unionByName(longer)
    counts = phrases.unionByName(frequent.select(F.array("number").alias("phrase"), "a"))
    phrase, size = F.col("phrase"), F.size("phrase")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("phrase", "a", "k", _cut(phrase, 1, F.col("k")).alias("first"), _cut(phrase, F.col("k") + 1, size - F.col("k")).alias("rest"))
    cuts = cuts.join(counts.select(phrase.alias("first"), F.col("a").alias("l")), "first").join(counts.select(phrase.alias("rest"), F.col("a").alias("r")), "rest")
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(18, 0)) * a div (l + r)"))
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    around = longer.select("phrase", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    around = around.select("phrase", "a", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    around = around.groupBy(_cut(phrase, F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    own = scored.join(around, "phrase", "left").filter(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    spelled = own.select("phrase", F.posexplode("phrase").alias("at", "number")).join(frequent.select("number", "lang", "word"), "number")
    spelled = spelled.groupBy("phrase", "lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    return own.join(spelled, "phrase").join(totals, "lang").select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    scores = phrase_scores(spark.read.parquet(f"{root}/documents.parquet"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scores.withColumn("rank", F.row_number().over(best).cast("long")).filter("rank <= 2000").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


#: What `language_collocations` returns.
LANGUAGE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')), '[^ \t]+') AS w
    FROM documents),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM pieces),
runs AS (SELECT lang, w[i : i + k - 1] AS p FROM starts, range(1, 5) AS t(k) WHERE i + k - 1 <= len(w)),
f AS (SELECT lang, p, count(*) AS a FROM runs GROUP BY ALL HAVING count(*) >= 30),
n AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
halves AS (SELECT lang, p, a, k, p[1:k] AS p1, p[k + 1 :] AS p2 FROM f, range(1, 4) AS t(k) WHERE k < len(p)),
cuts AS (
    SELECT h.*, l.a AS l, r.a AS r, (2000000::HUGEINT * h.a) // (l.a + r.a) AS score
    FROM halves h JOIN f l ON l.lang = h.lang AND l.p = p1 JOIN f r ON r.lang = h.lang AND r.p = p2),
scored AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, k) = 1),
around AS (
    SELECT lang, p[i : i + k - 1] AS p, max(a) AS most
    FROM f, range(2, 4) AS t(k), range(1, 4) AS s(i) WHERE k < len(p) AND i + k - 1 <= len(p) GROUP BY ALL),
kept AS (SELECT s.*, array_to_string(s.p, ' ') AS phrase FROM scored s LEFT JOIN around USING (lang, p) WHERE most IS NULL OR 100 * most < 80 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN n USING (lang) QUALIFY rank <= 2000
"""
