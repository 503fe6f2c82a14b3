"""End-to-end jobs: refresh the guest views, and produce the segmentation report.

Each step writes its table to its own folder under the output folder with
mode overwrite, and later steps read the written tables back, which cuts
lineage and lets a rerun skip steps that already finished (``resume=True``
skips a step whose folder holds a completed write). The tables of the views
lie in a folder named for the exports' files, so changed exports are built anew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.plans import segments
from dinerlytics.plans.guests import PIVOTED, guest_ordered, reservation_view_from_rows, user_view_from_rows
from dinerlytics.plans.visits import FACT_COLUMNS, visit_rows, with_fact_columns
from dinerlytics.session import new_run_dir
from dinerlytics.sources.tables import (
    read_csv, read_csv_table, read_raw, typed_items, typed_pos, typed_reservations, write_table,
)
from dinerlytics.streaming.store import exists


def _step(spark: SparkSession, path: str, build: Callable[[], DataFrame], resume: bool, partition_by=()) -> DataFrame:
    if not (resume and exists(spark, f"{path}/_SUCCESS")):
        write_table(build(), path, partition_by=partition_by)
    return spark.read.parquet(path)


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the present state of the exports: their files with sizes and times of change."""
    files = None
    for name in ("reservations", "pos", "pos_items"):
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir}/{name}.parquet")
        found = found.select("path", "length", "modificationTime")
        files = found if files is None else files.unionByName(found)
    entries = F.sort_array(F.collect_list(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))))
    return files.agg(F.sha2(F.array_join(entries, ","), 256).alias("version")).first()["version"][:16]


def guest_views_refresh(spark: SparkSession, data_dir: str, out_dir: str, resume: bool = True) -> DataFrame:
    """Load the exports, then build and write the visit fact, guest view and booking view.

    Returns one row per written table with its folder and row count. A stopped
    refresh resumes where it was if the exports have not changed since.
    """
    out_dir = f"{out_dir}/{input_version(spark, data_dir)}"
    raw_r = read_raw(spark, data_dir, "reservations")
    raw_p = read_raw(spark, data_dir, "pos")
    raw_i = read_raw(spark, data_dir, "pos_items")
    written = {}
    written["reservations"] = _step(spark, f"{out_dir}/reservations", lambda: typed_reservations(raw_r), resume)
    written["pos"] = _step(spark, f"{out_dir}/pos", lambda: typed_pos(raw_p), resume)
    items = _step(spark, f"{out_dir}/pos_items", lambda: typed_items(raw_i), resume)
    written["pos_items"] = items
    rows = _step(spark, f"{out_dir}/visit_rows", lambda: visit_rows(raw_r, raw_p), resume)
    written["visit_fact"] = _step(
        spark,
        f"{out_dir}/visit_fact",
        lambda: with_fact_columns(rows).select(*FACT_COLUMNS),
        resume,
        partition_by=("year_visit",),
    )
    written["user_view"] = _step(
        spark, f"{out_dir}/user_view", lambda: user_view_from_rows(rows, raw_r, items), resume
    )
    written["reservation_view"] = _step(
        spark, f"{out_dir}/reservation_view", lambda: reservation_view_from_rows(rows, items), resume
    )
    counts = [(name, f"{out_dir}/{name}", df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, path string, rows long")


def views_from_csv(spark: SparkSession, reservations: str, pos: str, items: Sequence[str], out_dir: str) -> DataFrame:
    """Guest and booking view from exports in CSV, written as CSV below ``out_dir``; returns the booking view as written.

    ``items`` are the yearly extracts of ticket lines, in any order. The exports
    are stored as parquet first, since several steps read them and a CSV file
    can't be read in parts; of the ticket lines, only the columns that the views use.
    """
    raw_r = _step(spark, f"{out_dir}/reservations", lambda: read_csv_table(spark, reservations, "reservations"), resume=False)
    raw_p = _step(spark, f"{out_dir}/pos", lambda: read_csv_table(spark, pos, "pos"), resume=False)
    lines = _step(spark, f"{out_dir}/pos_items", lambda: typed_items(read_csv_table(spark, items, "pos_items")).select(*PIVOTED), resume=False)
    rows = guest_ordered(visit_rows(raw_r, raw_p))
    write_table(user_view_from_rows(rows, raw_r, lines), f"{out_dir}/user_view", "csv")
    view = reservation_view_from_rows(rows, lines)
    return read_csv(spark, write_table(view, f"{out_dir}/reservation_view", "csv"), view.schema)


REPORT_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "repeat_totals": segments.repeat_totals,
    "repeat_by_weekday": segments.repeat_by_weekday,
    "repeat_by_week_part": lambda lv: segments.repeat_by(lv, "time_of_week"),
    "repeat_by_daypart": lambda lv: segments.repeat_by(lv, "time_of_day"),
    "repeat_by_happy_hour": lambda lv: segments.repeat_by(lv, "happy_hour_visit"),
    "repeat_by_holiday": lambda lv: segments.repeat_by(lv, "holiday"),
    "repeat_by_code": lambda lv: segments.repeat_by(lv, "code"),
    "repeat_by_discount": lambda lv: segments.repeat_by(lv, "discount_flag"),
    "zero_spend_discounts": segments.zero_spend_discounts,
    "discount_by_visit_no": segments.discount_by_visit_no,
    "return_counts": segments.return_counts,
    "spend_by_visit_no": segments.spend_by_visit_no,
    "party_share": segments.party_share,
    "party_revenue_share": segments.party_revenue_share,
    "category_order_rate": segments.category_order_rate,
    "server_scorecard": segments.server_scorecard,
    "top_tables": segments.top_tables,
    "box_spend_by_day": lambda lv: segments.box_spend_by(lv, "day_visit"),
    "box_spend_by_daypart": lambda lv: segments.box_spend_by(lv, "time_of_day"),
    "box_spend_by_happy_hour": lambda lv: segments.box_spend_by(lv, "happy_hour_visit"),
    "box_spend_by_code": lambda lv: segments.box_spend_by(lv, "code"),
    "box_spend_by_party": segments.box_spend_by_party,
    "box_discount": segments.box_discount,
    "box_discount_pct": segments.box_discount_pct,
    "box_days_between": segments.box_days_between,
    "box_category_spend": segments.box_category_spend,
}


def segmentation_report(spark: SparkSession, view: DataFrame, out_dir: str) -> DataFrame:
    """Write every chart table of the report from one stored labelled booking view.

    Tables derived from the server scorecard and top tables read those
    written tables. Returns one row per table with its row count.
    """
    lv = _step(spark, f"{out_dir}/labelled_view", lambda: segments.segment_labels(view), resume=False)
    done = {}
    for name, fn in REPORT_TABLES.items():
        done[name] = _step(spark, f"{out_dir}/{name}", lambda fn=fn: fn(lv).repartition(1), resume=False)
    sc, tt = done["server_scorecard"], done["top_tables"]
    derived = {
        "server_repeat_split": lambda: segments.server_repeat_split(lv, sc),
        "server_share_long": lambda: segments.server_share_long(sc),
        "server_trend": lambda: segments.server_trend(sc),
        "box_spend_by_server": lambda: segments.box_spend_by_server(lv, sc),
        "table_share": lambda: segments.table_share(lv, tt),
        "total_labels": lambda: segments.total_labels(done["repeat_totals"]),
    }
    for name, build in derived.items():
        done[name] = _step(spark, f"{out_dir}/{name}", lambda b=build: b().repartition(1), resume=False)
    counts = [(name, df.count()) for name, df in done.items()]
    return spark.createDataFrame(counts, "table_name string, rows long").withColumn(
        "report", F.lit("repeat_vs_first_time")
    )


def run_guest_views_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return guest_views_refresh(spark, data_dir, out_dir or new_run_dir(spark, "guest_views"))


def run_segmentation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "segmentation_report")
    views = guest_views_refresh(spark, data_dir, f"{out}/views")
    view = spark.read.parquet(views.filter(F.col("table_name") == "reservation_view").first()["path"])
    return segmentation_report(spark, view, f"{out}/report")
