"""Live and incremental jobs equal the batch jobs after stops, restarts and replays."""

import os

import pandas as pd
from pyspark.sql import functions as F

from dinerlytics.plans import guests, visits
from dinerlytics.sources.tables import read_raw, typed_items
from dinerlytics.streaming import incremental, live


def split_export(spark, data_dir, folder, parts):
    """Write the ticket export as ``parts`` files in export order (ranges of created_on_utc)."""
    pos = read_raw(spark, data_dir, "pos")
    times = sorted(r["created_on_utc"] for r in pos.select("created_on_utc").collect())
    cuts = [times[len(times) * i // parts] for i in range(parts)] + [times[-1] + 1]
    paths = []
    for i in range(parts):
        part = pos.filter((F.col("created_on_utc") >= cuts[i]) & (F.col("created_on_utc") < cuts[i + 1]))
        written = os.path.join(folder, f"_written-{i:03d}")
        part.coalesce(1).write.parquet(written)
        (produced,) = [f for f in os.listdir(written) if f.endswith(".parquet")]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        os.rename(os.path.join(written, produced), path)
        paths.append(path)
    return paths


def frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_live_visit_fact_survives_restart(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    src_all = os.path.join(scratch, "all")
    split_export(spark, d, src_all, 4)
    src = os.path.join(scratch, "arriving")
    os.makedirs(src)
    out = os.path.join(scratch, "live")
    r = read_raw(spark, d, "reservations")
    names = sorted(n for n in os.listdir(src_all) if n.endswith(".parquet"))
    for name in names[:2]:
        os.rename(os.path.join(src_all, name), os.path.join(src, name))
    live.start_live_visit_fact(spark, r, src, out, max_files_per_trigger=1).awaitTermination()
    for name in names[2:]:
        os.rename(os.path.join(src_all, name), os.path.join(src, name))
    live.start_live_visit_fact(spark, r, src, out, max_files_per_trigger=1, compact_every=3).awaitTermination()
    # A second restart with nothing new must not change anything.
    live.start_live_visit_fact(spark, r, src, out, max_files_per_trigger=1).awaitTermination()
    assert any(name.startswith("base=") for name in os.listdir(os.path.join(out, "fact")))
    key = ["loyalty_user_id", "loyalty_reservation_id"]
    got = frame(live.live_visit_fact(spark, out).select(*live.LIVE_FACT_COLUMNS), key)
    want = frame(visits.visit_fact(r, read_raw(spark, d, "pos")).select(*live.LIVE_FACT_COLUMNS), key)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_live_hourly_revenue_matches_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    src = os.path.join(scratch, "src")
    split_export(spark, d, src, 3)
    out = os.path.join(scratch, "hourly")
    live.start_live_hourly_revenue(spark, src, out, max_files_per_trigger=1, compact_every=1).awaitTermination()
    got = frame(live.live_hourly_revenue(spark, out), ["window_start"])
    pos = read_raw(spark, d, "pos").filter(F.col("ordinal").isNull() | (F.col("ordinal") == 1)).distinct()
    want = frame(live.hourly_revenue(pos), ["window_start"])
    pd.testing.assert_frame_equal(got[want.columns.tolist()], want, check_dtype=False)


def test_incremental_view_daily_merges_and_replay(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    r, p = read_raw(spark, d, "reservations"), read_raw(spark, d, "pos")
    i = typed_items(read_raw(spark, d, "pos_items"))
    state = os.path.join(scratch, "state")
    days = sorted(x["d"] for x in p.select(incremental.arrival_day(p).alias("d")).distinct().collect())
    cut = days[len(days) // 2]
    first = incremental.refresh(spark, r, p, i, state, days_per_merge=120, until=cut)
    before = frame(incremental.stored_view(spark, state), ["loyalty_user_id"])
    # Replaying the last committed merge leaves the view unchanged.
    last, done = incremental.committed(spark, state)
    replay_days = sorted(x["day"] for x in spark.read.parquet(f"{state}/commits/batch={last:012d}").collect())
    incremental.merge_days(spark, r, p, i, replay_days, state, last)
    pd.testing.assert_frame_equal(frame(incremental.stored_view(spark, state), ["loyalty_user_id"]), before)
    second = incremental.refresh(spark, r, p, i, state, days_per_merge=120)
    assert first >= 1 and second >= 1
    assert incremental.refresh(spark, r, p, i, state) == 0
    cols = incremental.VIEW_COLUMNS
    got = frame(incremental.stored_view(spark, state).select(*cols), ["loyalty_user_id"])
    want = frame(guests.user_view(r, p, i).select(*cols), ["loyalty_user_id"])
    pd.testing.assert_frame_equal(got, want, check_dtype=False, atol=1e-9)
