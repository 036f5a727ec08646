"""Per-iteration and test-case statistics on hand-checked samples."""

from __future__ import annotations

import math

import pytest

from kpilens.functions.tdist import t_cdf, t_ppf, t_sf_two_sided
from kpilens.operators import statistics as st


@pytest.mark.parametrize(
    "df, expected",
    [(1, 12.706205), (2, 4.302653), (9, 2.262157), (24, 2.063899), (29, 2.045230)],
)
def test_t_quantiles(df, expected):
    assert t_ppf(0.975, df) == pytest.approx(expected, abs=1e-6)
    assert t_cdf(t_ppf(0.975, df), df) == pytest.approx(0.975, abs=1e-12)


def test_t_two_sided_p_value():
    assert t_sf_two_sided(0.0, 10) == pytest.approx(1.0)
    assert t_sf_two_sided(t_ppf(0.975, 7), 7) == pytest.approx(0.05, abs=1e-10)


def _samples(spark, iterations=25, per_iteration=10):
    rows = [("e1", it, float(10 * it + j)) for it in range(iterations) for j in range(per_iteration)]
    return spark.createDataFrame(rows, "experiment_id string, iteration bigint, value double")


def test_iteration_statistics_by_hand(spark):
    stats = st.iteration_statistics(_samples(spark)).filter("iteration = 0").first()
    assert stats["mean"] == pytest.approx(4.5)
    assert stats["median"] == pytest.approx(4.5)
    assert stats["stddev"] == pytest.approx(3.027650, abs=1e-6)
    assert stats["p5"] == pytest.approx(0.45)
    assert stats["p25"] == pytest.approx(2.25)
    assert stats["p75"] == pytest.approx(6.75)
    assert stats["p95"] == pytest.approx(8.55)
    assert (stats["min"], stats["max"]) == (0.0, 9.0)


def test_test_case_statistics_by_hand(spark):
    per_it = st.iteration_statistics(_samples(spark))
    tc = {r["statistic"]: r for r in st.test_case_statistics(per_it).collect()}
    assert tc["mean"]["value"] == pytest.approx(124.5)
    assert tc["mean"]["confidence_interval"] == pytest.approx(30.379764, abs=1e-6)
    assert tc["stddev"]["confidence_interval"] == pytest.approx(0.0, abs=1e-9)
    assert set(tc) == set(st.INDICATORS)


def test_one_iteration_has_no_interval(spark):
    per_it = st.iteration_statistics(_samples(spark, iterations=1))
    tc = {r["statistic"]: r for r in st.test_case_statistics(per_it).collect()}
    assert tc["mean"]["value"] == pytest.approx(4.5)
    assert tc["mean"]["confidence_interval"] is None


def test_one_sample_iteration_nulls_the_deviation(spark):
    rows = [("e1", 0, 1.0), ("e1", 0, 3.0), ("e1", 1, 5.0)]
    samples = spark.createDataFrame(rows, "experiment_id string, iteration bigint, value double")
    per_it = {r["iteration"]: r for r in st.iteration_statistics(samples).collect()}
    assert per_it[1]["stddev"] is None
    tc = {r["statistic"]: r for r in st.test_case_statistics(st.iteration_statistics(samples)).collect()}
    assert tc["stddev"]["value"] is None and tc["stddev"]["confidence_interval"] is None
    assert tc["mean"]["value"] == pytest.approx(3.5)
    half = t_ppf(0.975, 1) * math.sqrt(4.5) / math.sqrt(2)  # iteration means 2 and 5
    assert tc["mean"]["confidence_interval"] == pytest.approx(half)


def test_single_sample_statistics_pool_iterations(spark):
    out = {r["statistic"]: r for r in st.single_sample_statistics(_samples(spark, 3, 1)).collect()}
    assert out["mean"]["value"] == pytest.approx(10.0)
    assert out["median"]["value"] == pytest.approx(10.0)
    assert all(r["confidence_interval"] is None for r in out.values())


def test_box_plot_needs_two_iterations_and_counts_outliers(spark):
    rows = [("a", 0, v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("a", 3, v) for v in (1.0, 2.0)]
    rows += [("b", 0, 1.0), ("b", 0, 2.0)]
    samples = spark.createDataFrame(rows, "experiment_id string, iteration bigint, value double")
    out = {(r["experiment_id"], r["iteration"]): r for r in st.box_plot_statistics(samples).collect()}
    assert set(out) == {("a", 0), ("a", 3)}
    first = out[("a", 0)]
    assert (first["q1"], first["median"], first["q3"]) == (2.0, 3.0, 4.0)
    assert first["upper_whisker"] == 4.0 and first["lower_whisker"] == 1.0
    assert first["outliers"] == 1


def test_approx_percentiles_are_sample_values_near_the_exact_rank(spark):
    rows = [("e", 0, float(v)) for v in range(2000)]
    samples = spark.createDataFrame(rows, "experiment_id string, iteration bigint, value double")
    r = st.approx_iteration_statistics(samples).first()
    assert r["mean"] == pytest.approx(999.5)
    for name, p in st.PERCENTILES.items():
        exact_rank = p * 1999
        assert float(r[name]).is_integer()
        assert abs(r[name] - exact_rank) <= 0.01 * 2000


def test_welch_test_matches_hand_computation(spark):
    a = [10.0, 12.0, 11.0, 13.0]
    b = [20.0, 18.0, 22.0]
    rows = [("A", "k", i, v) for i, v in enumerate(a)] + [("B", "k", i, v) for i, v in enumerate(b)] + [("C", "k", 0, 1.0)]
    per_it = spark.createDataFrame(rows, "experiment_id string, kpi string, iteration bigint, mean double")
    r = st.welch_test(per_it, "A", "B").first()
    va, vb = 5.0 / 3.0, 4.0
    se2 = va / 4 + vb / 3
    t = (11.5 - 20.0) / math.sqrt(se2)
    dof = se2**2 / ((va / 4) ** 2 / 3 + (vb / 3) ** 2 / 2)
    assert r["t"] == pytest.approx(t)
    assert r["df"] == pytest.approx(dof)
    assert r["p_value"] == pytest.approx(t_sf_two_sided(abs(t), dof))
    assert (r["iterations_a"], r["iterations_b"]) == (4, 3)
