"""Pack tokenized documents into sequences of one length, balanced by attention cost.

A sequence costs its length plus the squares of its pieces, as attention stays
inside a document. Documents go in descending length to the cheapest sequence
with room. Each task packs the documents it has read, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import slices, split_words

#: Letters of a word that needs no normalising but lower-casing, then its closing marks.
PLAIN_WORD = r"^(?P<letters>[a-zà-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    For vocabularies whose rules never join words across white space. Plain words
    go to the vocabulary's model directly, all others through every rule it has.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()

    def plain(self, pieces: pa.Array) -> list[list[int]]:
        model, letters = self.tokenizer.model.tokenize, self.letters
        return [[t.id for t in model(p if p.isascii() else p.encode().decode("latin-1").translate(letters))] if p else [] for p in pieces.to_pylist()]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's begin."""
        # Capital I with dot becomes two characters, as in the tokenizer; Arrow alone would drop the dot and make the word plain.
        lower = pc.utf8_lower(pc.replace_substring(words, "\u0130", "i\u0307")).dictionary_encode()
        parts = pc.extract_regex(lower.dictionary, PLAIN_WORD)
        simple = parts.is_valid()
        ids: list[list[int]] = [[]] * len(lower.dictionary)
        letters, marks = (pc.struct_field(parts, k).filter(simple).dictionary_encode() for k in ("letters", "marks"))
        heads, tails = self.plain(letters.dictionary), self.plain(marks.dictionary)
        at = np.flatnonzero(np.asarray(simple.cast(pa.uint8())))
        for i, a, b in zip(at.tolist(), letters.indices.to_pylist(), marks.indices.to_pylist(), strict=True):
            ids[i] = heads[a] + tails[b] if tails[b] else heads[a]
        # Words that are not plain are encoded as they stand, since markers of special tokens are matched before lower-casing.
        code = np.asarray(lower.indices)
        odd = np.flatnonzero(~np.isin(code, at)) if len(at) < len(ids) else np.zeros(0, np.int64)
        lists = [ids[c] for c in code.tolist()]
        for i, found in zip(odd.tolist(), self.tokenizer.encode_batch_fast(words.take(pa.array(odd)).to_pylist(), add_special_tokens=False), strict=True):
            lists[i] = found.ids
        begin = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
        return np.fromiter((t for own in lists for t in own), np.uint32, begin[-1]), begin

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        words, codes, text_begin = split_words(texts)
        ids, begin = self.encode_words(words)
        lengths = np.diff(begin)[codes] if len(codes) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(text_begin), np.int64)
        return ids[np.repeat(begin[codes] - ends[:-1], lengths) + np.arange(ends[-1])], ends[text_begin]


def balance(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths; pieces are (document, start, length, sequence, offset).

    Every sequence comes out full, but for at most log2(capacity) last ones whose
    lengths are powers of two.
    """
    pieces, sequences = [], 0
    for i in np.flatnonzero(lengths >= capacity):
        for start in range(0, lengths[i] - capacity + 1, capacity):
            pieces.append((int(i), start, capacity, sequences, 0))
            sequences += 1
    rest = lengths % capacity
    count = int(rest.sum()) // capacity
    cost, used = np.zeros(count), np.zeros(count, np.int64)
    over: list[tuple[int, int, int]] = []
    for i in np.argsort(-rest, kind="stable"):
        n = int(rest[i])
        if not n:
            break
        start = int(lengths[i]) - n
        at = int(np.argmin(np.where(used + n <= capacity, cost, np.inf))) if count else 0
        if not count or used[at] + n > capacity:
            over.append((int(i), start, n))
            continue
        pieces.append((int(i), start, n, sequences + at, int(used[at])))
        used[at] += n
        cost[at] += n + n * n / capacity
    # What found no room whole is cut to fill the gaps, and then sequences of powers of two.
    gaps = [(sequences + at, int(used[at]), capacity) for at in np.flatnonzero(used < capacity)][::-1]
    sequences += count
    left = sum(n for _, _, n in over) - sum(stop - start for _, start, stop in gaps)
    tail = [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]
    gaps = [(sequences + k, 0, n) for k, n in enumerate(tail)][::-1] + gaps
    for i, start, n in over:
        while n:
            at, offset, stop = gaps.pop()
            cut = min(n, stop - offset)
            pieces.append((i, start, cut, at, offset))
            if offset + cut < stop:
                gaps.append((at, offset + cut, stop))
            start, n = start + cut, n - cut
    return pieces


def _pack(path: str, capacity: int, end_id: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = WordEncoder(path), TaskContext.get().partitionId() << 33
        for batch in slices(batches, 1):
            ids, begin = encoder.encode(batch.column(1))
            lengths = np.diff(begin) + 1
            pieces = balance(lengths, capacity)
            doc, start, length, at, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            own = []
            for i, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True):
                piece = ids[begin[i] + a : min(begin[i] + a + n, begin[i + 1])]
                own.append(np.append(piece, np.uint32(end_id)) if len(piece) < n else piece)
            columns = [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(lengths[doc]), pa.array(at + sequence), pa.array(offset)]
            columns.append(pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64()))
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32"]
            if with_ids:
                flat = np.concatenate([np.zeros(0, np.int32), *own]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(flat)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
            sequence += int(at.max(initial=-1)) + 1

    return pack


def pack_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Sequences of `capacity` tokens, as one row for every piece of a document in them.

    A document's tokens are those of its text and `end_id`; a null text counts as
    empty and has that one token. Each token lies in exactly one piece. Rows that
    repeat an id are documents of their own. Other columns are ignored, and an
    empty table gives an empty result.

    Returns doc_id, start (tokens of the document before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence), ids_crc32 and, if
    `with_ids`, the piece's ids.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_pack(tokenizer_path, capacity, end_id, with_ids), schema)


def default_tokenizer() -> str:
    """Path of the word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return pack_sequences(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer(), with_ids=False)
