"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within the radius agree in at least two of radius + 2 groups of
bits, so each pair of groups deals the fingerprints into cells that together
hold every pair to compare. A cell is compared bit-sliced: the fingerprints'
bits are stored plane by plane, and carry-save counters add up the differences
of 64 fingerprints at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.components import smallest_linked, stored
from dinerlytics.operators.links import connected_components

SHINGLES_AT_ONCE = 100_000
#: Fingerprints compared at once: small cells are put together up to the first number, large ones split by the second.
TILE, CELL = 512, 4096
PLANES_BETWEEN_CHECKS = 16


def fingerprint_text(text: str | None, words: int = 4, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a text's shingles; 0 if it has no words."""
    parts = (text or "").encode().lower().split()  # bytes: lower-cases and splits by ASCII alone
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(parts) - words + 1)].tolist()
    ends = ends[min(words, len(parts)) - 1 :].tolist() if parts else []
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[some], ends[some])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of ``text`` as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([fingerprint_text(text.as_py(), words) for text in batch], np.uint64).view(np.int64))

    return simhash(text)


def near_codes(planes: np.ndarray, flips: np.ndarray, apart: np.ndarray, radius: int) -> np.ndarray | None:
    """Bits of the codes in ``planes`` within ``radius`` of each row of ``flips``, without those set in ``apart``.

    None as soon as no pair can be within the radius any more.
    """
    counter = [np.zeros_like(apart) for _ in range((radius + 1).bit_length())]
    far = apart.copy()
    for plane in range(0, 64, 2):
        one, two = (planes[p] ^ flips[:, p, None] for p in (plane, plane + 1))
        # A full adder takes two planes in; its carry ripples through the higher digits.
        either = one ^ two
        carry = (one & two) | (counter[0] & either)
        counter[0] ^= either
        for digit in counter[1:]:
            digit ^= carry
            carry &= ~digit
        far |= carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            above, equal = far.copy(), ~far
            for k, digit in reversed(list(enumerate(counter))):
                if radius >> k & 1:
                    equal &= digit
                else:
                    above |= equal & digit
                    equal &= ~digit
            if not (~above).any():
                return None
    return ~above


def close_pairs(codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all unsigned 64-bit codes that differ in at most ``radius`` bits, as links that keep
    each group of such codes together (not all of its pairs)."""
    n = len(codes)
    bits = np.unpackbits(codes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((-(-n // 64) * 64, 64), np.uint8)
    padded[:n] = bits
    planes = np.ascontiguousarray(np.packbits(padded, axis=0, bitorder="little").T).view(np.uint64)
    flips = bits.astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF)
    links = []
    for at in range(0, n, TILE):
        rows = np.arange(at, min(at + TILE, n))
        for left in range(at, n, TILE):
            # Each pair counts once: not a code with itself, nor with padding.
            columns = np.arange(left, min(left + TILE, len(padded)))
            apart = np.packbits((columns <= rows[:, None]) | (columns >= n), axis=1, bitorder="little").view(np.uint64)
            near = near_codes(planes[:, left // 64 : (left + TILE) // 64], flips[rows], apart, radius)
            if near is None:
                continue
            i, j = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
            i, j = i + at, j + left
            if len(i) > 2 * TILE:
                root = smallest_linked(i, j, n)
                i = np.flatnonzero(root != np.arange(n))
                j = root[i]
            links.append((i, j))
    a, b = (np.concatenate([np.zeros(0, int), *ends]) for ends in zip(*links)) if links else (np.zeros(0, int),) * 2
    root = smallest_linked(a, b, n)
    linked = np.flatnonzero(root != np.arange(n))
    return root[linked], linked


def _cells(prints: DataFrame, radius: int) -> DataFrame:
    """(cell, code, id): every two codes within the radius share a cell; none has many more than 2 * CELL codes."""
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    masks = [sum(1 << bit for k in pair for bit in range(cuts[k], cuts[k + 1])) for pair in combinations(range(radius + 2), 2)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(signed(mask)))) for k, mask in enumerate(masks)]
    keyed = prints.select(F.explode(F.array(*keys)).alias("key"), "code", "id")
    large = keyed.groupBy("key").count().where(F.col("count") > CELL).select("key", F.ceil(F.col("count") / CELL).cast("int").alias("parts"))
    # The parts of a large cell meet in pairs.
    own, other = F.pmod(F.xxhash64("code"), "parts").cast("int"), F.col("other")
    dealt = (
        keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    return dealt.select(F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("cell"), "code", "id")


def link_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between ids whose codes differ in at most ``radius`` bits, enough to keep every group together.

    ``prints`` has a long column code, each value once, and a long column id.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cell: np.ndarray, code: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
            same = cell[1:] == cell[:-1]
            shared = np.append(same, False) | np.append(False, same)
            cell, code, ids = cell[shared], code[shared], ids[shared]
            ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell))
            a, b, at = [], [], 0
            while at < len(cell):
                fit = np.searchsorted(ends, at + TILE, "right") - 1
                end = ends[fit] if fit >= 0 and ends[fit] > at else ends[np.searchsorted(ends, at, "right")]
                i, j = close_pairs(code[at:end].view(np.uint64), radius)
                a.append(ids[at:end][i])
                b.append(ids[at:end][j])
                at = end
            none = [np.zeros(0, np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(none + a)), pa.array(np.concatenate(none + b))], ["a", "b"])

        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns)]
            last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0  # the last cell may go on
            rest = [x[last:] for x in rows]
            yield links(*(x[:last] for x in rows))
        yield links(*rest)

    cells = _cells(prints, radius)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, code, component_id) of every row of ``docs``.

    code is the SimHash of the text's shingles of ``words`` words (a null text
    or one without words: 0), component_id the smallest doc_id that links of at
    most ``radius`` differing bits reach. Rows that share a doc_id are one
    document with several texts; a row without doc_id gets no component_id
    and links nothing. Other columns are ignored.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), words).alias("code")))
    distinct = stored(prints.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("id")))
    several = prints.groupBy("doc_id").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low <> high")
    same_id = prints.join(several, "doc_id").join(distinct, "code").select("doc_id", "id")
    groups = connected_components(link_fingerprints(distinct, radius).unionByName(same_id.toDF("a", "b")))
    of_code = distinct.join(groups, "id", "left").select("code", F.coalesce("component_id", "id").alias("component_id"))
    found = prints.join(of_code, "code", "left")
    return found.select("doc_id", "code", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller doc_id."""
    copies = near_duplicates(docs, words, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
