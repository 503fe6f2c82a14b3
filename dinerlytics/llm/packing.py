"""Packing of tokenized examples into training sequences under several limits at once.

Each task fills one sequence after another from its examples. Of those that
fit, it takes the one whose needs (tokens, segments, loss-bearing tokens) have
the largest dot product with the room left. When none fits, it cuts one to size,
so that sequences need almost no padding.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.words import gather, in_slices, join_ragged, number_words, read_vocabulary

WORDS_AT_ONCE = 5_000
WORDS_KEPT = 400_000
#: Room of fewer tokens is padded rather than filled with a piece cut off an example.
LEAST_CUT = 8

PIECES = "doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts under a vocabulary that drops white space, encoding each distinct word once."""

    def __init__(self, vocabulary: bytes):
        # Spark runs one task per core; threads of the library would only add memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(vocabulary.decode())
        self.known: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and where each text begins and ends."""
        words, numbers, bounds = number_words(texts, lambda text: text.replace("\n", " ").split(" "))
        ids = [self.known.get(word) for word in words]
        new = [i for i, known in enumerate(ids) if known is None]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            for i, found in zip(some, self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)):
                ids[i] = np.array(found.ids, "<u4").tobytes()
        self.known.update((words[i], ids[i]) for i in new[: max(0, WORDS_KEPT - len(self.known))])
        flat, word_bounds = gather(*join_ragged(ids, "<u4"), numbers)
        return flat, word_bounds[bounds]


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> WordEncoder:
    return WordEncoder(vocabulary)


class Packer:
    """Places examples into sequences; the last one stays open for the next call."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self.limits = np.array([tokens, segments, loss_tokens], float)
        self.room = self.limits.copy()
        self.sequence = 0

    def _close(self) -> None:
        self.room = self.limits.copy()
        self.sequence += 1

    def pack(self, sizes: np.ndarray, free: np.ndarray) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Pieces (example, start, length, loss-bearing tokens, sequence, offset) that hold every token once.

        ``sizes`` are the examples' tokens, of which the first ``free`` bear no loss.
        """
        most, _, most_loss = self.limits
        # What is left of each example; finished ones are taken out when they are half of all.
        rows, start = np.arange(len(sizes)), np.zeros(len(sizes), int)
        size, loss = sizes.astype(float), np.maximum(sizes - free, 0).astype(float)
        left = len(sizes)
        while left:
            if 2 * left < len(rows):
                rows, start, size, loss = (x[size > 0] for x in (rows, start, size, loss))
            room, segments, loss_room = self.room
            fits = (size > 0) & (size <= room) & (loss <= loss_room)
            # Every example needs one segment, so segments don't change the order.
            i = int(np.argmax(np.where(fits, size * (room / most**2) + loss * (loss_room / most_loss**2), -1.0)))
            length = int(size[i])
            if not fits[i]:
                i = int(np.argmax(size))
                before_loss = max(0, int(free[rows[i]] - start[i]))
                length = int(min(size[i], room, before_loss + loss_room))
                if length < min(LEAST_CUT, most, most_loss):
                    self._close()
                    continue
            end = start[i] + length
            with_loss = int(max(0, end - max(start[i], free[rows[i]])))
            yield int(rows[i]), int(start[i]), length, with_loss, self.sequence, int(most - room)
            self.room -= (length, 1, with_loss)
            start[i], size[i], loss[i] = end, size[i] - length, loss[i] - with_loss
            left -= not size[i]
            if not self.room[:2].all():
                self._close()


def pack_examples(
    examples: DataFrame, vocabulary: bytes, *, prompt: str | None = None, end_id: int = 1,
    tokens: int = 2048, segments: int = 128, loss_tokens: int | None = None, with_ids: bool = True,
) -> DataFrame:
    """Pieces of the column text of ``examples``, placed into sequences of at most ``tokens`` tokens.

    An example is the ids of its text and ``end_id``; for instruction data,
    ``prompt`` names a column whose ids come first and bear no loss. A sequence
    also has at most ``segments`` pieces and ``loss_tokens`` (by default
    ``tokens``) loss-bearing tokens. Returns a row for each piece: doc_id, start
    and length in its example, loss_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens (of the example),
    sequence_id, offset in the sequence and, unless ``with_ids`` is off, the ids.
    Null and empty texts consist of ``end_id``. Rows that share a doc_id are
    separate examples; other columns are ignored. Each task leaves at most one
    sequence partly filled.
    """
    columns = [F.col("doc_id").cast("long"), F.col(prompt) if prompt else F.lit(None).cast("string"), F.col("text")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(vocabulary), Packer(tokens, segments, loss_tokens or tokens)
        first_id = TaskContext.get().partitionId() << 40
        for batch in in_slices(batches):
            doc_ids, prompts, texts = (column.to_pylist() for column in batch.columns)
            ids, bounds = encoder.encode_texts(texts)
            before, before_bounds = encoder.encode_texts(prompts) if prompt else (ids[:0], np.zeros(len(texts) + 1, int))
            end = np.array([end_id], "<u4")
            free = np.diff(before_bounds)
            example = lambda i: np.concatenate([before[before_bounds[i] : before_bounds[i + 1]], ids[bounds[i] : bounds[i + 1]], end])
            sizes = np.diff(bounds) + free + 1
            rows, cut = [], []
            for i, start, length, loss, sequence, offset in packer.pack(sizes, free):
                piece = example(i)[start : start + length]
                rows.append((doc_ids[i], start, length, loss, zlib.crc32(piece), sizes[i], first_id + sequence, offset))
                cut.append(piece)
            arrays = [pa.array(column, pa.int64()) for column in zip(*rows)]
            if with_ids and rows:
                cuts = np.cumsum([0, *map(len, cut)]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(cuts, np.concatenate(cut).astype(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECES + ", ids array<int>" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    return examples.select(*columns).toDF("doc_id", "prompt", "text").mapInArrow(pack, schema)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens: where each piece lies, and a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_examples(docs, read_vocabulary("word_bpe_49k.json"), with_ids=False).drop("loss_tokens")
