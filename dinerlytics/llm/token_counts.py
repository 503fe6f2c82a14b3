"""Token counts of whole texts under a SentencePiece BPE vocabulary.

Pieces never span a blank that follows another character, so a text is cut
there and each distinct part of a batch is merged once. All parts are merged
together: their symbols lie in one ragged numpy array, and every round applies
each part's pair of best rank.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.words import number_words, read_vocabulary

BLANK = "▁"  # stands for a space in pieces
NO_PAIR = np.iinfo(np.int32).max
PARTS_AT_ONCE = 100_000


class PieceMerger:
    """Counts the pieces that the vocabulary's merges leave of a string."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        special = lambda i: p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i)
        scores = {p.id_to_piece(i): p.get_score(i) for i in range(p.get_piece_size()) if not special(i)}
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in scores):
            raise ValueError("pieces of this vocabulary span words")
        symbols = [*scores, *sorted({c for piece in scores for c in piece} - scores.keys())]
        number = {s: i for i, s in enumerate(symbols)}
        self.size = len(symbols) + 5
        # A symbol outside the vocabulary is spelled in bytes; the last four numbers stand for unseen characters of 1 to 4 bytes.
        self.tokens = np.array([1 if s in scores else len(s.encode()) for s in symbols] + [0, 1, 2, 3, 4])
        self.of_char = np.repeat(np.arange(1, 5, dtype=np.int32) + len(symbols), [0x80, 0x780, 0xF800, 0x100000])
        for s, i in number.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i

        levels, rank = np.unique([-s for s in scores.values()], return_inverse=True)
        pairs = sorted(
            (number[s[:cut]] * self.size + number[s[cut:]], rank[number[s]], number[s])
            for s in scores for cut in range(1, len(s)) if s[:cut] in number and s[cut:] in number
        )
        self.keys, self.ranks, self.merged = (np.array(x, t) for x, t in zip(zip(*pairs), (np.int64, np.int32, np.int32)))
        # Several equal pairs of a part can merge in one round if no pair with the new piece would come before them.
        self.repeatable = np.bincount(rank, minlength=len(levels))[rank] == 1
        self.repeatable.resize(self.size)
        for side in (self.keys // self.size, self.keys % self.size):
            early = side < len(scores)
            late = side[early]
            self.repeatable[late[self.ranks[early] <= rank[late]]] = False

    def _pairs(self, symbols: np.ndarray, part: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of the pairs that begin at the positions ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at].astype(np.int64) * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        valid = (self.keys[found] == key) & (after > at) & (part[at] == part[after])
        return np.where(valid, self.ranks[found], NO_PAIR), self.merged[found]

    def count(self, parts: list[str]) -> np.ndarray:
        """Number of tokens of each part."""
        symbols = self.of_char[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        part = np.repeat(np.arange(len(parts), dtype=np.int32), np.fromiter(map(len, parts), np.int64, len(parts)))
        counts = np.zeros(len(parts), np.int64)
        rank, merged = self._pairs(symbols, part, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(part)))
            over = best == NO_PAIR
            if over.any():
                counts += np.bincount(part[over], self.tokens[symbols[over]], len(parts)).astype(np.int64)
                symbols, part, rank, merged, best = (x[~over] for x in (symbols, part, rank, merged, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # Of pairs that overlap, every second one merges, from the left.
            row = np.arange(len(hits))
            begins = np.diff(hits, prepend=-2) > 1
            every_second = (row - np.maximum.accumulate(np.where(begins, row, 0))) % 2 == 0
            leftmost = np.diff(part[hits], prepend=-1) > 0
            hits = hits[every_second & (leftmost | self.repeatable[merged[hits]])]
            symbols[hits] = merged[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, part, rank, merged = (x[keep] for x in (symbols, part, rank, merged))
            here = hits - np.arange(len(hits))
            changed = np.concatenate([here, here[here > 0] - 1])
            rank[changed], merged[changed] = self._pairs(symbols, part, changed)
        return counts

    def count_texts(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text; 0 for null."""
        cut = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
        parts, numbers, bounds = number_words(texts, lambda text: cut(self.processor.normalize(text)))
        counts = [self.count(parts[i : i + PARTS_AT_ONCE]) for i in range(0, len(parts), PARTS_AT_ONCE)]
        total = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts])[numbers])])
        return np.diff(total[bounds])


@functools.lru_cache(maxsize=2)
def _merger(model: bytes) -> PieceMerger:
    return PieceMerger(model)


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of ``text`` (long), without begin, end or other special tokens.

    ``model`` is the content of a SentencePiece BPE model file. Null and empty
    texts have 0 tokens; texts are counted whole whatever their length.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = _merger(model)
        for batch in batches:
            yield pa.array(merger.count_texts(batch.to_pylist()), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of its column text.

    Columns of these names are replaced, all others kept. One row comes out for each row.
    """
    sized = docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    counted = sized.withColumn("n_tokens", token_count(F.col("text"), model))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary("piece_bpe_32k.model")).drop("text")
