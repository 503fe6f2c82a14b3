"""Helpers shared by the tokenizing operators: vocabulary files and distinct words of a batch of texts."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder`` (by default the one that TOKENIZER_DIR names).

    It is read once where the job starts and travels with the task's code, so
    executors need no copy of the folder. Such files have a few MB at most.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def number_words(texts: Iterable[str | None], split: Callable[[str], list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct words, number of each word of all texts back to back, where each text begins and ends in it).

    A word is then encoded once however often the batch repeats it, and a word
    of a text takes four bytes. A null text has no words.
    """
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    sizes = [0]

    def split_all() -> Iterator[list[str]]:
        for text in texts:
            words = split(text or "")
            sizes.append(len(words))
            yield words

    numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(split_all())), np.int32)
    return list(known), numbers, np.cumsum(sizes)


def in_slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``most_bytes`` bytes, so that what a task makes of one stays small."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row i of a ragged array is ``values[bounds[i]:bounds[i + 1]]``: the rows ``which``, in the same form."""
    sizes = np.diff(bounds)[which]
    ends = np.cumsum(sizes)
    at = np.arange(sizes.sum()) + np.repeat(bounds[:-1][which] - (ends - sizes), sizes)
    return values[at], np.concatenate([[0], ends])


def join_ragged(rows: list[bytes], dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The ragged array whose rows are the given buffers of ``dtype``."""
    return np.frombuffer(b"".join(rows), dtype), np.cumsum([0, *map(len, rows)]) // np.dtype(dtype).itemsize
