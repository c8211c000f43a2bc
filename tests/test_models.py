"""Segments, recommendations and forecasts: checked against brute-force
recomputation and held-out data, since they have no single right answer."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gymledger.operators import forecast, segments
from gymledger.operators.base import existing_pairs
from gymledger.plans import reports
from gymledger.sources import load_tables


def test_segments_cover_members_and_are_stable_clusters(spark, sf001):
    result = reports.member_segments(spark, sf001).toPandas()
    assert result.member_id.is_unique
    assert set(result.segment) <= set(range(5))
    x = result[segments.FEATURES].to_numpy()
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    labels = result.segment.to_numpy()
    centres = np.stack([z[labels == s].mean(axis=0) for s in sorted(set(labels))])
    nearest = np.array(sorted(set(labels)))[
        ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)]
    assert (nearest == labels).mean() > 0.98


def test_recommendations_are_new_and_ranked(spark, odd):
    recs = reports.activity_recommendations(spark, odd)
    t = load_tables(spark, odd, ["enrollments", "members", "activities"])
    held = existing_pairs(t["enrollments"], t["members"], t["activities"])
    assert recs.join(held, ["member_id", "activity_id"]).count() == 0
    assert recs.join(t["activities"], "activity_id", "left_anti").count() == 0
    per = recs.groupBy("member_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"),
                                        F.count_distinct("activity_id").alias("d"))
    assert per.where("n > 5 OR n != top OR n != d").count() == 0
    assert per.count() == t["members"].select("member_id").distinct().count()


def test_forecast_without_a_feed_is_zero(spark):
    feed = spark.createDataFrame([], "change_id long, member_id long, activity_id long, action string, "
                                     "channel string, changed_at timestamp, received_at timestamp")
    held = spark.createDataFrame([(1, 5), (2, 5), (1, 6)], "member_id long, activity_id long")
    got = forecast.join_forecast(feed, held, horizon=2).collect()
    assert sorted((r.activity_id, r.forecast_joins) for r in got) == [(5, 0), (5, 0), (6, 0), (6, 0)]


def test_forecast_follows_steady_and_growing_histories(spark):
    # a made-up feed over the first quarter: two joins a day in activity 1, one more
    # join each week in activity 2, and an enrollment without joins in activity 3
    start = dt.datetime(2026, 1, 1, 12)
    days = [start + dt.timedelta(days=i) for i in range(90)]
    rows = [(1, d) for d in days for _ in range(2)]
    rows += [(2, d) for i, d in enumerate(days[6:]) if i % 7 == 0 for _ in range(i // 7 + 1)]
    feed = spark.createDataFrame([(i, i, a, "join", d, d, "app") for i, (a, d) in enumerate(rows)],
                                 "change_id long, member_id long, activity_id long, action string, "
                                 "changed_at timestamp, received_at timestamp, channel string")
    held = spark.createDataFrame([(1, 3)], "member_id long, activity_id long")
    got = forecast.join_forecast(feed, held).orderBy("activity_id", "week_start").collect()
    assert got[0].week_start == dt.date(2026, 4, 1) and len(got) == 39
    assert [r.forecast_joins for r in got[:13]] == pytest.approx([14] * 13)
    assert [r.forecast_joins for r in got[13:26]] == pytest.approx(list(range(13, 26)))
    assert [(r.forecast_joins, r.enrolled_at_start) for r in got[26:]] == [(0, 1)] * 13
