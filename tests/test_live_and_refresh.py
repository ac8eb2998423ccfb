"""Segment moves, profile refresh, keyed stream tables, cleaned scoring and buyer segments against small made-up cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from segscope.operators.cleaning import Limits, newest_per_key, within_limits
from segscope.operators.model import SegmentModel
from segscope.operators.moves import monthly_moves, segment_steps
from segscope.plans import buyer_jobs, cleaning_jobs, segment_jobs, stream_jobs
from segscope.session import new_work_dir
from segscope.streaming.jobs import LIVE_DDL
from segscope.streaming.keyed_table import KeyedTable

UTC = dt.timezone.utc


def test_moves_equal_a_walk_over_each_customer(spark):
    # Made-up lines: one customer holds most of them, several share an instant, months and hours change in between.
    draw, start = random.Random(5), dt.datetime(2026, 1, 30, tzinfo=UTC)
    lines = [
        (1 if n % 3 else n % 7 + 2, n, start + dt.timedelta(minutes=draw.randrange(6000) // 5 * 5), draw.randrange(3))
        for n in range(600)
    ]
    steps, who = defaultdict(int), defaultdict(set)
    last = {}
    for customer, _, at, cluster in sorted(lines, key=lambda r: (r[0], r[2], r[1])):
        if customer in last:
            move = (at.date().replace(day=1), last[customer], cluster)
            steps[move] += 1
            who[move].add(customer)
        last[customer] = cluster
    df = spark.createDataFrame(lines, "customer_id bigint, row_seq bigint, exported_at timestamp, cluster int")
    got = {(r["month"], r["from_cluster"], r["to_cluster"]): (r["steps"], r["customers"]) for r in monthly_moves(segment_steps(df)).collect()}
    assert got == {m: (n, len(who[m])) for m, n in steps.items()}


def test_moves_cover_every_line_but_the_first(spark, sf_small):
    steps = segment_jobs.segment_moves(spark, sf_small).agg(F.sum("steps")).first()[0]
    lines = cleaning_jobs.integrate_sources(spark, sf_small).select("row_seq", "customer_id").distinct()
    assert steps == lines.count() - lines.select("customer_id").distinct().count()


def test_keyed_table_takes_replayed_and_late_batches(spark):
    table = KeyedTable(new_work_dir(spark, "keyed-test"), LIVE_DDL, "customer_id", buckets=4)
    day = lambda n: dt.datetime(2026, 1, n)
    rows = lambda *r: spark.createDataFrame(r, LIVE_DDL)
    assert table.read(spark).count() == 0
    batches = [rows((1, 1, day(5), 7, 0), (2, 2, day(5), 7, 1)), rows((1, 3, day(4), 7, 2), (2, 4, day(5), 7, 2)), rows((3, 5, day(1), 7, 0))]
    for number in (0, 1, 1, 2, 2):
        table.merge(batches[number], number, newest_per_key)
    assert sorted((r["customer_id"], r["row_seq"], r["cluster"]) for r in table.read(spark).collect()) == [(1, 1, 0), (2, 4, 2), (3, 5, 0)]


def test_keyed_table_rewrites_only_touched_buckets(spark):
    table = KeyedTable(new_work_dir(spark, "keyed-test"), LIVE_DDL, "customer_id", buckets=16)
    rows = lambda ids, seq: spark.createDataFrame([(i, seq, dt.datetime(2026, 1, 1), 7, seq) for i in ids], LIVE_DDL)
    table.merge(rows(range(200), 1), 0, newest_per_key)
    first, reader = table.folders(spark), table.read(spark)
    for batch in range(1, 5):
        table.merge(rows([5, 1000 + batch], 1 + batch), batch, newest_per_key)
    last = table.folders(spark)
    changed = [bucket for bucket in first if first[bucket] != last[bucket]]
    assert len(first) == 16 and 1 <= len(changed) <= 5
    # Whoever began to read before the changes sees none of them.
    assert {(r["customer_id"], r["row_seq"]) for r in reader.collect()} == {(i, 1) for i in range(200)}
    now = {r["customer_id"]: r["row_seq"] for r in table.read(spark).collect()}
    assert now == {i: 1 for i in range(200)} | {5: 5} | {1000 + b: 1 + b for b in range(1, 5)}
    unused = table.unused(spark, keep=1)
    assert unused and not {f"{table.path}/data/{folder}/bucket={bucket}" for bucket, folder in last.items()} & set(unused)
    assert table.unused(spark, keep=5) == []


def test_live_segments_follow_the_newest_line(spark, sf_small):
    got = {r["customer_id"]: r["row_seq"] for r in stream_jobs.live_customer_segments(spark, sf_small).collect()}
    newest = {}
    for r in cleaning_jobs.integrate_sources(spark, sf_small).select("customer_id", "row_seq", "exported_at").collect():
        newest[r["customer_id"]] = max(newest.get(r["customer_id"], (r["exported_at"], 0)), (r["exported_at"], r["row_seq"]))
    assert got == {c: seq for c, (_, seq) in newest.items()}


def test_stored_limits_reproduce_the_cleaned_table(spark, sf_small):
    run = cleaning_jobs.run_cleaning(spark, sf_small)
    again = within_limits(run.kept, cleaning_jobs.cleaning_limits(spark, sf_small), ["customer_id"])
    assert again.exceptAll(cleaning_jobs.cleaned_table(spark, sf_small)).isEmpty()


def test_buying_behaviour_counts_repeated_lines_and_skips_gaps(spark):
    orders = spark.createDataFrame([(1, 7, 10.0), (2, 7, float("nan")), (3, None, 5.0), (4, 8, None)], "o_orderkey bigint, o_custkey bigint, o_totalprice double")
    lines = spark.createDataFrame([(1, 2.0, 0.1), (1, 2.0, 0.1), (2, None, 0.4), (3, 9.0, 0.0)], "l_orderkey bigint, l_quantity double, l_discount double")
    got = {r[0]: tuple(r)[1:] for r in buyer_jobs.buying_behaviour(orders, lines).collect()}
    assert got[8] == (1, None, None, None)
    assert got[7][:3] == (2, 10.0, 4.0) and abs(got[7][3] - 0.2) < 1e-12


def test_buyers_are_nearest_to_their_own_centre(spark, sf_small):
    df = buyer_jobs.segment_buyers(spark, sf_small).toPandas()
    features = ["orders", "spend", "quantity", "discount", "balance"]
    z = (df[features] - df[features].mean()) / df[features].std(ddof=0)
    centres = z.groupby(df["cluster"]).mean()
    away = ((z.to_numpy()[:, None, :] - centres.to_numpy()[None]) ** 2).sum(axis=2)
    assert list(centres.index) == list(range(len(centres)))
    assert (away[range(len(df)), df["cluster"]] <= away.min(axis=1) + 1e-9).all()
    assert df.groupby("cluster")["spend"].mean().is_monotonic_increasing
