"""Raw export schemas, readers, typing and sinks.

The three exports arrive with epoch-second times and, for item lines, every
column as text. Readers always pass an explicit schema (no inference pass over
the data), and typing is done with JVM-side expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlytics.functions.text import parse_decimal
from dinerlytics.functions.time import epoch_to_ts

RESERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("loyalty_reservation_id", T.LongType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("loyalty_user_id", T.LongType()),
        T.StructField("parent_venue_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("party_size", T.IntegerType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("made_on", T.LongType()),
        T.StructField("reservation_date", T.LongType()),
        T.StructField("created_on_utc", T.LongType()),
        T.StructField("modified_on_utc", T.LongType()),
    ]
)

POS_SCHEMA = T.StructType(
    [
        T.StructField("loyalty_visit_id", T.LongType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("loyalty_reservation_id", T.LongType()),
        T.StructField("loyalty_user_id", T.LongType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("cover_count", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("open_date", T.LongType()),
        T.StructField("visit_date", T.LongType()),
        T.StructField("created_on_utc", T.LongType()),
        T.StructField("modified_on_utc", T.LongType()),
    ]
)

ITEM_ID_COLUMNS = (
    "loyalty_visit_item_id",
    "loyalty_visit_id",
    "loyalty_reservation_id",
    "venue_id",
    "parent_venue_id",
)
ITEM_TEXT_COLUMNS = ("item_name", "item_category_name", "item_subcategory_name", "loyalty_category_name")
ITEM_NUMBER_COLUMNS = ("amount", "amount_per_unit", "discount", "quantity")

ITEMS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ITEM_ID_COLUMNS + ITEM_TEXT_COLUMNS + ITEM_NUMBER_COLUMNS]
)

# Text survives these options unchanged: null is an empty cell, blank text a pair of quotes, and line breaks and
# quotes stand inside quotes. While reading, U+FFFF stands for null; Unicode reserves it for such use.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_WRITTEN = {**CSV_FORMAT, "nullValue": "", "emptyValue": '""', "quoteAll": False}
CSV_READ = {**CSV_FORMAT, "nullValue": "\uffff", "emptyValue": "", "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}

SCHEMAS = {"reservations": RESERVATIONS_SCHEMA, "pos": POS_SCHEMA, "pos_items": ITEMS_SCHEMA}

RESERVATION_TIMES = ("made_on", "reservation_date", "created_on_utc", "modified_on_utc")
POS_TIMES = ("open_date", "visit_date", "created_on_utc", "modified_on_utc")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export (``<data_dir>/<name>.parquet``) with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV files with header lines as one table, whatever their order.

    Fails when a header names other columns than ``schema`` or a cell doesn't fit
    its type. One task reads a file, as line breaks may stand inside text. A row
    that is null in its only column would be an empty line, which is skipped.
    """
    return spark.read.schema(schema).options(**CSV_READ).csv([paths] if isinstance(paths, str) else list(paths))


def read_csv_table(spark: SparkSession, paths: str | Sequence[str], name: str) -> DataFrame:
    """One of the three exports from CSV files.

    Several paths (yearly item extracts) are read as one table; header lines
    repeated inside appended item files stay as rows and are removed by typing.
    """
    return read_csv(spark, paths, SCHEMAS[name])


def typed_reservations(raw: DataFrame) -> DataFrame:
    """Booking export with epoch seconds turned into UTC wall-clock timestamps."""
    return raw.withColumns({c: epoch_to_ts(F.col(c)) for c in RESERVATION_TIMES})


def typed_pos(raw: DataFrame) -> DataFrame:
    """Ticket export with epoch seconds turned into UTC wall-clock timestamps."""
    return raw.withColumns({c: epoch_to_ts(F.col(c)) for c in POS_TIMES})


def typed_items(raw: DataFrame) -> DataFrame:
    """Item lines typed: header residue dropped, ids to long, amounts to double.

    Amount text may carry white space, be empty or 'NA'; anything that is not a
    plain decimal number becomes null instead of failing the job.
    """
    kept = raw.filter(
        F.col("loyalty_visit_item_id").isNull() | (F.col("loyalty_visit_item_id") != F.lit("loyalty_visit_item_id"))
    )
    return kept.select(
        *[F.trim(F.col(c)).try_cast("long").alias(c) for c in ITEM_ID_COLUMNS],
        *[F.col(c) for c in ITEM_TEXT_COLUMNS],
        *[parse_decimal(F.col(c)).alias(c) for c in ITEM_NUMBER_COLUMNS],
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write a table, replacing what a previous run left at ``path``.

    Parquet by default; ``fmt="csv"`` writes a header line and no row index, and
    :func:`read_csv` gives the same values back.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITTEN)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
