"""Hand-worked cases of single rules, and tables that are stored as several files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from segscope.functions.numeric import round_half_even, sql_parse_number
from segscope.operators import quantiles
from segscope.operators.forest import NodeForest
from segscope.operators.model import SegmentModel
from segscope.operators.quantiles import column_order_statistics, exact_quantiles, median_filled_quantiles
from segscope.plans import cleaning_jobs, model_jobs


def test_a_line_break_is_no_part_of_a_number(spark):
    texts = {"45": 45.0, " 45\t": 45.0, "45\n": None, "\n45": None, "1e3": 1000.0, ".5": 0.5, "5.": 5.0, ".": None, "inf": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.expr(sql_parse_number("t")).alias("x"))
    assert {r.t: r.x for r in rows.collect()} == texts


def test_quartiles_and_rounding(spark):
    values = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "x double")
    assert exact_quantiles(values, ["x"], {"q1": 0.25, "q3": 0.75})[("x",)]["q1"] == 1.75
    row = spark.range(1).select(round_half_even(F.lit(6.25), 1).alias("a"), round_half_even(F.lit(-0.01), 1).alias("b")).first()
    assert row.a == 6.2 and str(row.b) == "0.0"


def test_forest_votes(spark):
    nodes = [(0, 1, 0, 0.5, 0), (0, 2, -1, 0.0, 0), (0, 3, -1, 0.0, 1), (1, 1, -1, 0.0, 2), (2, 1, 0, 0.0, 0), (2, 2, -1, 0.0, 0), (2, 3, -1, 0.0, 1)]
    forest = NodeForest(spark.createDataFrame(nodes, "tree int, node long, position int, threshold double, cluster int"))
    assert forest.predict(np.array([[0.5], [0.6], [-1.0]])).tolist() == [0, 1, 0]


def test_one_error_names_all_missing_columns(spark, sf_small, tmp_path):
    for name, gone in (("viewing_activity", ["row_seq", "titles_viewed"]), ("customer_profile", ["age"])):
        spark.read.parquet(f"{sf_small}/{name}.parquet").drop(*gone).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (cleaning_jobs.validate_input, cleaning_jobs.clean_and_integrate):
        with pytest.raises(ValueError) as error:
            job(spark, str(tmp_path))
        assert all(c in str(error.value) for c in ("behaviour.row_seq", "titles_viewed", "age"))


def test_a_second_cleaning_run_replaces_the_first(spark, sf_small, tmp_path):
    for _ in range(2):
        cleaned = cleaning_jobs.clean_and_integrate(spark, sf_small, str(tmp_path))
    assert cleaning_jobs.latest_cleaning(spark, str(tmp_path)).inputFiles() == cleaned.inputFiles()
    assert cleaning_jobs.latest_cleaning(spark, str(tmp_path), "summary").first().rows_after_cleaning == cleaned.count()


def test_run_comparison_counts_every_customer_once(spark, sf_small):
    rows = model_jobs.run_comparison(spark, sf_small).collect()
    clusters = {r.cluster: r.customers for r in rows}
    assert sum(r.shared_customers for r in rows) == sum(clusters.values()) == cleaning_jobs.cleaned_table(spark, sf_small).count()
    for c in clusters:
        own = [r for r in rows if r.cluster == c]
        assert sum(r.nearest for r in own) == 1 and min(own, key=lambda r: r.distance).nearest


@pytest.fixture(scope="module")
def many_files(spark, sf_small, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf_small):
        spark.read.parquet(f"{sf_small}/{name}").repartition(12).write.parquet(f"{path}/{name}")
    return str(path)


def test_ranks_of_many_columns_are_found_without_unpivoting(spark):
    rng = np.random.default_rng(3)
    a = np.concatenate([rng.normal(size=900) * 1e3, [-0.0, 0.0, 1e-300, -1e300]])
    b = rng.integers(-3, 4, size=len(a))
    rows = [(float(x), None if i % 5 == 0 else int(y)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b int").repartition(5)
    known = {"a": sorted(r[0] for r in rows), "b": sorted(r[1] for r in rows if r[1] is not None)}
    wanted = {c: {0, 1, len(v) // 4, len(v) // 2, len(v) - 1} for c, v in known.items()}
    assert column_order_statistics(df, wanted) == {c: {r: known[c][r] for r in ranks} for c, ranks in wanted.items()}


def test_counting_stops_once_the_values_left_are_equal(spark, monkeypatch):
    passes, count = [], quantiles._count_bins
    monkeypatch.setattr(quantiles, "_count_bins", lambda prefixes, width, left: passes.append(len(prefixes)) or count(prefixes, width, left))
    # Prices share their first bits only with few others; the neighbours of 1.0 differ from it in the last bit.
    close = [1.0, float(np.nextafter(1.0, 2.0)), float(np.nextafter(1.0, 0.0))]
    df = spark.createDataFrame([(i / 100, close[i % 3], 7.0) for i in range(300)], "price double, close double, same double").repartition(4)
    got = column_order_statistics(df, {"price": {0, 150}, "close": {0, 150, 299}, "same": {9}})
    assert got == {"price": {0: 0.0, 150: 1.5}, "close": {0: close[2], 150: 1.0, 299: close[1]}, "same": {9: 7.0}}
    assert passes == [3, 2, 1, 1, 1]


def test_distance_to_the_own_centre(spark):
    model = SegmentModel(1, 2, ["a", "b"], [1.0, 0.0], [2.0, 1.0], [[1.0, 0.0], [5.0, 3.0]])
    rows = spark.createDataFrame([(3.0, 0.0, 0), (3.0, 0.0, 1), (None, 1.0, 0), (1.0, 1.0, None)], "a double, b double, cluster int")
    away = rows.select(model.distance_to_own().alias("d"))
    assert [r["d"] for r in away.collect()] == [1.0, 10.0, None, None]
    # However many centres there are, the plan does not spell them out.
    many = SegmentModel(1, 500, ["a", "b"], [1.0, 0.0], [2.0, 1.0], [[float(c), 0.0] for c in range(500)])
    assert len(str(rows.select(many.distance_to_own())._jdf.queryExecution().analyzed())) < 5_000


@pytest.mark.parametrize("exact_limit", [5, 1_000_000])
def test_quantiles_after_filling_gaps_match_numpy(spark, exact_limit):
    rng = np.random.default_rng(3)
    # Made-up columns: few and many gaps, with ties, an even and an odd number of values, and no value at all.
    columns = {"a": (60, 1), "b": (31, 20), "c": (8, 1000), "d": (1, 9), "e": (0, 1)}
    data = {c: [float(v) for v in rng.integers(0, top, n)] + [None] * (60 - n) for c, (n, top) in columns.items()}
    df = spark.createDataFrame(list(zip(*data.values())), ", ".join(f"{c} double" for c in data))
    got = median_filled_quantiles(df, list(data), {"q1": 0.25, "q2": 0.5, "q3": 0.75}, exact_limit=exact_limit)
    assert got.pop("e") == {"n": 60, "median": None, "q1": None, "q2": None, "q3": None}
    for c, row in got.items():
        values = [v for v in data[c] if v is not None]
        filled = values + [np.median(values)] * (60 - len(values))
        assert [row["n"], row["median"]] == [60, np.median(values)]
        assert [row["q1"], row["q2"], row["q3"]] == pytest.approx(list(np.quantile(filled, [0.25, 0.5, 0.75])), abs=1e-12)
