"""Keyed delta tables kept as per-batch folders.

Every micro-batch (or daily batch) writes its rows to ``<table>/batch=<id>``
with mode overwrite, so replaying a batch after a stop rewrites the same
folder instead of adding rows. The current table is the latest row per key
over all batches.

:func:`compact` folds the batches so far into one folder ``<table>/base=<id>``
of few files. Readers take the newest base that is marked as complete and the
batches after it. The mark is the last file to be written, so they switch from
the old files to the new ones in one step, and a stop before it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.operators.versions import latest_version

# Files of a partition are merged up to this size.
FILE_BYTES = 128 * 1024 * 1024

# Folders that this process wrote; compaction removes no others.
_written: set[str] = set()


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id:012d}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))
    _written.add(batch_path(table, batch_id))


def write_batches(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Fills a new table with many batches at once; the long column ``batch`` names each row's.

    Every batch has files of its own, as if it had been written alone.
    """
    named = df.withColumn("batch", F.lpad(F.col("batch").cast("string"), 12, "0"))
    # A fixed number of tasks: few bytes in many files take long in one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named.repartition(tasks, "batch").write.partitionBy("batch", *partition_by).parquet(table)
    _written.update(f"{table}/{name}" for name in _folders(df.sparkSession, table, "batch="))


def _hadoop(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return fs.exists(hpath)


def _folders(spark: SparkSession, table: str, prefix: str) -> list[str]:
    """Names of the table's folders that begin with ``prefix``, in order."""
    fs, hpath = _hadoop(spark, table)
    if not fs.exists(hpath):
        return []
    return sorted(name for status in fs.listStatus(hpath) if (name := status.getPath().getName()).startswith(prefix))


def live_folders(spark: SparkSession, table: str) -> tuple[str | None, list[str]]:
    """(the base that readers use, the batches after it)."""
    complete = [name for name in _folders(spark, table, "base=") if exists(spark, f"{table}/{name}/_SUCCESS")]
    base = complete[-1] if complete else None
    after = base.replace("base=", "batch=") if base else ""
    return base, [name for name in _folders(spark, table, "batch=") if name > after]


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """All rows of a table, with the column ``batch``; None if empty."""
    base, batches = live_folders(spark, table)
    reader = spark.read if schema is None else spark.read.schema(schema)
    parts = [reader.parquet(f"{table}/{base}")] if base else []
    if batches:
        # One pattern for all of them, unless a base has replaced the earlier ones.
        paths = [f"{table}/{name}" for name in batches] if base else [f"{table}/batch=*"]
        parts.append(reader.option("basePath", table).parquet(*paths).withColumn("batch", F.col("batch").cast("long")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None


def current(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame | None:
    """Latest row per key over all batches (the upserted table)."""
    rows = read_batches(spark, table)
    if rows is None:
        return None
    latest = latest_version(rows, key, [F.col("batch")])
    return latest.drop("batch")


def live_files(spark: SparkSession, table: str, partition: str | None = None) -> DataFrame:
    """(partition value as text, files, bytes) of the data files that readers use."""
    base, batches = live_folders(spark, table)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    found = listed.load([f"{table}/{name}" for name in [base, *batches] if name]).select("path", "length")
    value = F.url_decode(F.regexp_extract("path", f"/{partition}=([^/]+)/", 1)) if partition else F.lit("")
    return found.groupBy(value.alias("value")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(spark: SparkSession, table: str, partition: str | None = None, key: Sequence[str] = (), file_bytes: int = FILE_BYTES) -> list[str]:
    """Merges all batches so far into few files; returns replaced folders that are left.

    Every row stays, or with ``key`` the latest row per key. Each value of the
    column ``partition`` gets one file per ``file_bytes``. Replaced folders are
    removed if this process wrote them. Others stay, unread, for the storage's own
    clean-up. A batch that is replayed later is passed over. Without new batches nothing happens.
    """
    base, batches = live_folders(spark, table)
    if batches:
        rows = read_batches(spark, table)
        if key:
            rows = latest_version(rows, key, [F.col("batch")])
        sizes = live_files(spark, table, partition).select("value", F.ceil(F.col("bytes") / file_bytes).cast("int").alias("slices"))
        tasks = sizes.agg(F.sum("slices")).first()[0] or 1
        # A row's slice follows from its values, so a repeated task deals the rows alike.
        value = F.col(partition).cast("string") if partition else F.lit("")
        dealt = rows.withColumn("_value", value).join(F.broadcast(sizes), F.col("_value") == F.col("value"), "left")
        dealt = dealt.withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), F.coalesce("slices", F.lit(1))))
        dealt = dealt.repartition(tasks, "_value", "_slice").select(*rows.columns)
        writer = dealt.write.mode("overwrite")
        new = f"{table}/{batches[-1].replace('batch=', 'base=')}"
        (writer.partitionBy(partition) if partition else writer).parquet(new)
        _written.add(new)
    return remove_replaced(spark, table)


def replace_rows(df: DataFrame, table: str) -> None:
    """Puts ``df``, which may be made from the table's own rows, in place of all rows so far, in one step.

    Later batches are added to it. Replaced folders stay until :func:`remove_replaced`.
    """
    base, batches = live_folders(df.sparkSession, table)
    newest = (batches[-1] if batches else base or f"base={0:012d}").partition("=")[2]
    batch, _, version = newest.partition(".")
    new = f"{table}/base={batch}.{int(version or 0) + 1:06d}"
    rows = df if "batch" in df.columns else df.withColumn("batch", F.lit(int(batch)).cast("long"))
    rows.write.mode("overwrite").parquet(new)
    _written.add(new)


def remove_replaced(spark: SparkSession, table: str) -> list[str]:
    """Removes the folders that readers have left for newer ones, if this process wrote them; returns the others."""
    base, batches = live_folders(spark, table)
    left = []
    for name in _folders(spark, table, "batch=") + _folders(spark, table, "base="):
        path = f"{table}/{name}"
        if name in (base, *batches) or not base or name.partition("=")[2] > base.partition("=")[2]:
            continue
        if path in _written:
            fs, hpath = _hadoop(spark, path)
            fs.delete(hpath, True)
            _written.discard(path)
        else:
            left.append(path)
    return left
