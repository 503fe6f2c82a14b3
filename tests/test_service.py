"""Forecasts and occupancy on small made-up tickets."""

import os

from pyspark.sql import functions as F

from dinerlytics.plans import service
from dinerlytics.sources.tables import read_raw
from tests.rows import frames, ticket


def test_forecast_uses_only_tickets_of_a_week_before(spark):
    days = [f"2017-04-{d:02d} 19:00" for d in range(1, 31)] + [f"2017-05-{d:02d} 19:00" for d in range(1, 20)]
    rows = [ticket(i, 0, day, covers=i % 9) for i, day in enumerate(days)]
    _, pos, _ = frames(spark, tickets=rows + rows[:5])
    _, changed, _ = frames(spark, tickets=rows[:43] + [ticket(900, 0, "2017-05-14 12:00", covers=500)])

    def forecasts(tickets):
        return {str(r["visit_day"]): (r["covers"], r["forecast"]) for r in service.covers_forecast(tickets, "2017-05-10", "2017-05-22").collect()}

    before, after = forecasts(pos), forecasts(changed)
    assert len(before) == 13 and before["2017-05-22"][0] == 0
    same_weekday = [i % 9 for i, day in enumerate(days) if day[:10] in ("2017-05-03", "2017-04-26", "2017-04-19", "2017-04-12", "2017-04-05")]
    assert abs(before["2017-05-10"][1] - sum(same_weekday) / 5) < 1e-9
    for day in range(10, 20):
        assert before[f"2017-05-{day}"][1] == after[f"2017-05-{day}"][1]
    assert before["2017-05-21"][1] != after["2017-05-21"][1]


def test_forecast_beats_last_weeks_covers(spark, data_root):
    pos = read_raw(spark, os.path.join(data_root, "sf0.01"), "pos")
    got = service.covers_forecast(pos).toPandas()
    daily = {r["day"]: r["covers"] for r in service.covers_per_day(pos).collect()}
    day = spark.createDataFrame(got[["visit_day"]]).select(F.unix_date("visit_day")).toPandas().iloc[:, 0]
    naive = (got.covers - [daily.get(d - 7, 0) for d in day]).abs().mean()
    assert len(got) == 56 and (got.covers - got.forecast).abs().mean() < naive


def test_a_ticket_counts_in_every_quarter_hour_it_touches(spark):
    _, pos, _ = frames(spark, tickets=[ticket(1, 0, "2016-05-01 19:00", covers=3), ticket(2, 0, "2016-05-01 19:14", covers=None, table=None)])
    closing = F.when(F.col("loyalty_visit_id") == 1, F.col("open_date") + 900).otherwise(F.col("open_date") + 120)
    got = service.floor_occupancy(pos.withColumn("visit_date", closing)).orderBy("slot_start").collect()
    assert [(str(r["slot_start"]), r["tickets"], r["tables"], r["covers"]) for r in got] == [
        ("2016-05-01 19:00:00", 2, 1, 3), ("2016-05-01 19:15:00", 1, 0, 0)]
