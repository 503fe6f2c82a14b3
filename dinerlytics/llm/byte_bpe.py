"""Byte-level BPE encoding and decoding of whole texts with DuckDB's recursive queries.

Within each task the distinct words of a batch become rows of (word, position,
token). A recursive query joins neighbouring tokens with the merge table and
contracts each word's leftmost pair of lowest rank, until no word has a pair
left. Ordered aggregation then gives each word's ids and the bytes they stand for.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.words import gather, join_ragged, number_words, read_vocabulary

#: How the vocabulary's authors cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern sees it. No match spans the border between another character and white space.
BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+").findall
WORDS = regex.compile(SPLIT).findall
ROWS_AT_ONCE = 200_000
LONG_WORD = 1_000  # bytes
CHUNKS_AT_ONCE = 200_000
WORDS_KEPT = 400_000
MEMORY_MB = 300  # more only for a word of over a million bytes

# A row holds a token of a word, its position, and the token and position after it. In each step, best is the
# word's leftmost pair of lowest rank (22 bits each for the positions of its two tokens), and gone the token that
# the pair's first one takes in. Words without a pair are done.
ENCODE_SQL = """
WITH RECURSIVE parts AS (
    SELECT word, pos, token, next_token, pos + 1 AS next_pos, false AS done FROM letters
    UNION ALL
    (WITH best AS (
        SELECT word, min((merged::BIGINT << 44) | (pos::BIGINT << 22) | next_pos) AS pair
        FROM parts JOIN merges ON first = token AND second = next_token
        WHERE NOT done GROUP BY word
    ), merge AS (
        SELECT word, (pair >> 44)::INTEGER AS merged, ((pair >> 22) & 4194303)::INTEGER AS merged_pos,
               gone.pos AS gone_pos, gone.next_token AS after_token, gone.next_pos AS after_pos
        FROM best JOIN parts gone USING (word) WHERE gone.pos = (pair & 4194303)::INTEGER
    )
    SELECT word, pos,
           CASE WHEN pos = merged_pos THEN merged ELSE token END,
           CASE WHEN pos = merged_pos THEN after_token WHEN next_pos = merged_pos THEN merged ELSE next_token END,
           CASE WHEN pos = merged_pos THEN after_pos ELSE next_pos END,
           merged IS NULL
    FROM parts LEFT JOIN merge USING (word)
    WHERE NOT done AND pos IS DISTINCT FROM gone_pos)
)
"""

# The same for long words, with many contractions of a word in one step: every pair of the lowest rank among all
# pairs near it. No token in the word is longer than {longest} bytes, so what comes before such a pair lies too far
# away to change its tokens, and the result is that of one contraction after the other. Of pairs that overlap in a
# row, as in a run of one letter, every other one is contracted from the left. A rank is calm if no contraction with
# its token ranks lower; otherwise that one might come in between, and only the leftmost pair is taken.
ENCODE_LONG_SQL = """
WITH RECURSIVE parts AS (
    SELECT word, pos, token, next_token, pos + 1 AS next_pos, false AS done FROM letters
    UNION ALL
    (WITH pairs AS (
        SELECT word, pos, next_pos, merged, calm, lag(next_pos) OVER along = pos AND lag(merged) OVER along = merged AS goes_on,
               row_number() OVER along AS number,
               min(merged) OVER near AS lowest, min((merged::BIGINT << 40) | pos) OVER near = (merged::BIGINT << 40) | pos AS leftmost
        FROM parts JOIN merges ON first = token AND second = next_token WHERE NOT done
        WINDOW along AS (PARTITION BY word ORDER BY pos),
               near AS (PARTITION BY word ORDER BY pos RANGE BETWEEN {longest} PRECEDING AND 2 * {longest} FOLLOWING)
    ), ranked AS (
        SELECT *, max(CASE WHEN goes_on THEN NULL ELSE 2 * number + (merged = lowest)::INTEGER END) OVER (PARTITION BY word ORDER BY pos) AS row_start FROM pairs
    ), chosen AS (
        SELECT word, pos, next_pos, merged FROM ranked
        WHERE leftmost OR (calm AND merged = lowest AND row_start % 2 = 1 AND (number - row_start // 2) % 2 = 0)
    ), merge AS (
        SELECT word, merged, chosen.pos AS merged_pos, gone.pos AS gone_pos, gone.next_token AS after_token, gone.next_pos AS after_pos
        FROM chosen JOIN parts gone USING (word) WHERE gone.pos = chosen.next_pos
    )
    SELECT parts.word, pos, coalesce(own.merged, token),
           coalesce(ahead.merged, CASE WHEN own.merged IS NULL THEN next_token ELSE own.after_token END),
           coalesce(own.after_pos, next_pos), parts.word NOT IN (SELECT word FROM merge)
    FROM parts LEFT JOIN merge own ON own.word = parts.word AND own.merged_pos = pos
    LEFT JOIN merge ahead ON ahead.word = parts.word AND ahead.merged_pos = coalesce(own.after_pos, next_pos)
    WHERE NOT done AND NOT EXISTS (FROM merge gone WHERE gone.word = parts.word AND gone.gone_pos = pos))
)
"""

DECODE_SQL = """
SELECT word, list(token ORDER BY pos) AS ids, unhex(string_agg(hex(bytes), '' ORDER BY pos)) AS decoded
FROM parts JOIN vocabulary USING (token) WHERE done GROUP BY word ORDER BY word
"""


class ByteEncoder:
    """Encodes words by a vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        merges = [
            (ranks[t[:cut]], ranks[t[cut:]], rank)
            for t, rank in ranks.items() for cut in range(1, len(t)) if t[:cut] in ranks and t[cut:] in ranks
        ]
        # Words that are tokens themselves need no merging, nor do the first others that the process meets.
        self.known = {token: (np.uint32(rank).tobytes(), token) for token, rank in ranks.items()}
        self.most_known = len(ranks) + WORDS_KEPT
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.by_length = sorted(ranks, key=len, reverse=True)
        lowest_after = dict.fromkeys(ranks.values(), len(ranks))
        for first, second, merged in merges:
            lowest_after[first], lowest_after[second] = min(lowest_after[first], merged), min(lowest_after[second], merged)
        # Without a folder for temporary files nothing is spilled to the executor's disk.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": f"{MEMORY_MB}MB", "temp_directory": ""})
        self._create("vocabulary", token=pa.array(ranks.values(), pa.int32()), bytes=pa.array(ranks.keys(), pa.binary()))
        calm = pa.array([lowest_after[merged] > merged for _, _, merged in merges])
        self._create("merges", **{name: pa.array(x, pa.int32()) for name, x in zip(("first", "second", "merged"), zip(*merges))}, calm=calm)

    def _create(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def encode(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """For each word its ids as little-endian unsigned 32-bit integers, and the bytes they decode to."""
        spelled = [word.encode() for word in words]
        out = [self.known.get(s) for s in spelled]
        rest = [i for i, known in enumerate(out) if known is None]
        sizes = np.fromiter((len(spelled[i]) for i in rest), np.int64, len(rest))
        short, long = np.flatnonzero(sizes < LONG_WORD), np.flatnonzero(sizes >= LONG_WORD)
        # Groups of whole words, so that a step has a bounded number of rows.
        groups = np.split(short, np.flatnonzero(np.diff(np.cumsum(sizes[short]) // ROWS_AT_ONCE)) + 1)
        for group in [*groups, *long[:, None]]:
            query = ENCODE_SQL
            if len(group) == 1 and sizes[group[0]] >= LONG_WORD:
                longest = next(len(token) for token in self.by_length if token in spelled[rest[group[0]]])
                self.db.execute(f"SET memory_limit = '{max(MEMORY_MB, MEMORY_MB * sizes[group[0]] // 1_000_000)}MB'")
                query = ENCODE_LONG_SQL.replace("{longest}", str(longest))
            size = sizes[group]
            tokens = self.of_byte[np.frombuffer(b"".join(spelled[rest[i]] for i in group), np.uint8)]
            ends = np.cumsum(size)
            next_token = np.append(tokens[1:], -1)[: len(tokens)]
            next_token[ends - 1] = -1
            letters = pa.table({
                "word": np.repeat(group, size).astype(np.int32),
                "pos": (np.arange(len(tokens)) - np.repeat(ends - size, size)).astype(np.int32),
                "token": tokens,
                "next_token": next_token.astype(np.int32),
            })
            self.db.register("letters", letters)
            found = self.db.sql(query + DECODE_SQL).to_arrow_table().combine_chunks()
            self.db.unregister("letters")
            ids = found["ids"].combine_chunks()
            flat, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            for word, a, b, decoded in zip(found["word"].to_pylist(), bounds, bounds[1:], found["decoded"].to_pylist()):
                out[rest[word]] = (flat[a:b].tobytes(), decoded)
        for i in rest[: max(0, self.most_known - len(self.known))]:
            self.known[spelled[i]] = out[i]
        return out

    def encode_texts(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """The ids of each text and the bytes decoded from them."""
        if not texts:
            return [], []
        chunks, chunk_numbers, text_bounds = number_words(texts, CHUNKS)
        words, word_numbers, chunk_bounds = number_words(chunks, WORDS)
        parts = [join_ragged(part, dtype) for part, dtype in zip(zip(*self.encode(words)), ("<u4", "u1"))]
        out: tuple[list[bytes], list[bytes]] = ([], [])
        # Texts are put together a few at a time; their positions take more memory than the texts.
        for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(text_bounds[1:] // CHUNKS_AT_ONCE)) + 1):
            begin, end = text_bounds[group[0]], text_bounds[group[-1] + 1]
            numbers, of_chunk = gather(word_numbers, chunk_bounds, chunk_numbers[begin:end])
            for done, part in zip(out, parts or [(np.empty(0, "u1"), np.zeros(1, int))] * 2):
                flat, bounds = gather(*part, numbers)
                cuts = bounds[of_chunk[text_bounds[group[0] : group[-1] + 2] - begin]]
                done += [flat[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        return out


@functools.lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> ByteEncoder:
    return ByteEncoder(ranks_file)


def encode_bytes(text: Column, ranks_file: bytes) -> Column:
    """Token ids of ``text`` as an array of ints.

    ``ranks_file`` is the content of a .tiktoken file. Null and empty texts give
    an empty array; strings of special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, _ = _encoder(ranks_file).encode_texts(batch.to_pylist())
            bounds = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))

    return encode(text)


def round_trip_digest(text: Column, ranks_file: bytes) -> Column:
    """Struct of n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and decoded_sha256
    (of the bytes that the ids decode to), to compare encodings without moving the ids. Null counts as empty."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            ids, decoded = _encoder(ranks_file).encode_texts(batch.to_pylist())
            columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(sha, ids), pa.string()), pa.array(map(sha, decoded), pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def run_byte_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the encoded and of the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = round_trip_digest(F.col("text"), read_vocabulary("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", digest.alias("digest")).select("doc_id", "digest.*")
