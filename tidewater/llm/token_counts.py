"""Token counts under a unigram model, scoring shared beginnings of words once.

Distinct words form a trie, walked level by level with arrays. A node's best
score depends only on the nodes above it, so words that begin alike share that
work; where a word ends, the node's token count is the word's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import mix, slices, split_words

SPACE = "▁"  # stands before each word in the vocabulary
BASE = np.uint64(0x100000001B3)


class UnigramCounter:
    """Best segmentation of words into pieces whose probability follows Zipf's law by rank.

    A character outside the vocabulary costs as many tokens as it has bytes.
    """

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        ranks = np.arange(1, len(pieces) + 1)
        scores = -np.log(ranks) - np.log(np.sum(1 / ranks))
        self.unknown = float(scores.min(initial=0)) - 1
        hashes = np.array([self.hash_of(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], scores[order]
        self.lengths = sorted({len(p) for p in pieces} | {1})

    @staticmethod
    def hash_of(piece: str) -> np.uint64:
        value = np.zeros(1, np.uint64)
        for c in piece:
            value = value * BASE + mix(np.array([ord(c)], np.uint64))
        return value[0]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, which are sorted, distinct and not empty."""
        flat = np.frombuffer("".join(SPACE + w for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begin = np.cumsum(lengths) - lengths
        counts = np.zeros(len(words), np.int64)
        alive, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        # Of the last levels, deepest first: each node's parent, hash, best score and tokens.
        levels = [(np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, BASE)]), dtype=np.uint64)
        depth = 0
        while len(alive):
            letter = flat[begin[alive] + depth]
            fresh = np.ones(len(alive), bool)
            fresh[1:] = (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])
            parent, own = node[fresh], letter[fresh]
            node = np.cumsum(fresh) - 1
            hashes = levels[0][1][parent] * BASE + mix(own.astype(np.uint64))
            size = 1 + (own > 0x7F) + (own > 0x7FF) + (own > 0xFFFF)
            best, tokens = np.full(len(own), -np.inf), np.zeros(len(own), np.int64)
            above = parent
            for k, (up, start, score, used) in enumerate(levels, 1):
                if k in self.lengths:
                    wanted = hashes - start[above] * powers[k]
                    at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1) if len(self.hashes) else None
                    known = self.hashes[at] == wanted if at is not None else np.zeros(len(own), bool)
                    total = score[above] + np.where(known, self.scores[at] if at is not None else 0, self.unknown * size if k == 1 else -np.inf)
                    better = total > best
                    best = np.where(better, total, best)
                    tokens = np.where(better, used[above] + np.where(known, 1, size), tokens)
                above = up[above]
            levels = [(parent, hashes, best, tokens), *levels][: self.longest]
            depth += 1
            ends = lengths[alive] == depth
            counts[alive[ends]] = tokens[node[ends]]
            alive, node = alive[~ends], node[~ends]
        return counts


def vocabulary(path: str) -> list[str]:
    """The word pieces of a SentencePiece model in rank order, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(vocabulary(path))
        for batch in slices(batches, 1):
            words, codes, begin = split_words(batch.column(1))
            order = np.asarray(pc.sort_indices(words))
            tokens = np.zeros(len(words), np.int64)
            tokens[order] = counter.count(words.take(pa.array(order)).to_pylist())
            total = np.concatenate([[0], np.cumsum(tokens[codes])]) if len(codes) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(begin)), pa.array(np.diff(total[begin]))], ["doc_id", "n_words", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and unigram tokens of every row's whole text.

    Words are what stands between ASCII white space. A null or empty text has
    none. Rows may repeat; other columns are ignored, and an empty table gives
    an empty result. Returns doc_id, n_words and n_tokens.
    """
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_count(vocabulary_path), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under a vocabulary of 32,000 pieces."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
