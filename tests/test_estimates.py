"""Approximate, sampled and fitted results checked against exact answers from pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from folders import data_folder
from natalstar.plans import trends


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"), dtype_backend="pyarrow")


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def frame(df):
    return df.toPandas()


def nearest_rank_ok(values, q, got, slack):
    values = np.sort(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_distinct_states_within_five_percent(spark, folder):
    st = table(folder, "birth_staging")
    st = st[st.state.notna() & st.year.notna()]
    exact = st.assign(n=st.state.str.rstrip(" ")).groupby("year").n.nunique()
    got = frame(trends.approx_distinct_states_per_year(spark, folder)).set_index("year")
    for year, n in exact.items():
        err = abs(got.approx_states[year] - n)
        assert err <= (1 if n < 20 else 0.05 * n)


def test_age_quantiles_within_one_percent_of_rank(spark, folder):
    st = table(folder, "birth_staging").drop_duplicates(["source_file", "line_no"])
    age = st.mother_average_age.astype("float64")
    st = st.assign(age=age)[age.notna() & np.isfinite(age) & st.year.notna()]
    got = frame(trends.approx_age_quantiles_by_year(spark, folder)).set_index("year")
    for year, grp in st.groupby("year"):
        vals = grp.age.to_numpy()
        row = got.loc[year]
        assert row["values"] == len(vals)
        slack = 0 if len(vals) < 100 else 0.01 * len(vals)
        assert nearest_rank_ok(vals, 0.5, row.p50, slack)
        assert nearest_rank_ok(vals, 0.9, row.p90, slack)


def test_births_median_within_one_percent_of_rank(spark, folder):
    f = table(folder, "birth_fact")
    f = f[f.births.notna()]
    got = frame(trends.approx_births_median_per_state(spark, folder)).set_index("state_id")
    for sid, grp in f.groupby("state_id"):
        vals = grp.births.to_numpy(dtype="int64")
        assert got.loc[sid, "values"] == len(vals)
        assert nearest_rank_ok(vals, 0.5, got.loc[sid, "approx_median"], max(1, 0.01 * len(vals)))


def test_top_states_by_rows(spark, folder):
    st = table(folder, "birth_staging")
    names = st.state.dropna().str.rstrip(" ")
    n = len(names)
    exact = names.value_counts()
    got = frame(trends.approx_top_states_by_rows(spark, folder)).set_index("state_name")
    assert len(got) <= 20
    for name, c in exact.items():
        if c > 0.01 * n:
            assert name in got.index
    for name, row in got.iterrows():
        assert exact[name] > 0.005 * n
        assert abs(row.approx_rows - exact[name]) <= 0.001 * n


def test_sampled_estimates_within_four_standard_errors(spark, folder):
    f = table(folder, "birth_fact")
    got = frame(trends.sampled_year_birth_estimates(spark, folder)).set_index("year")
    assert len(got) > 0
    for year, row in got.iterrows():
        b = f[(f.year == year) & f.births.notna()].births.astype("float64")
        assert abs(row.estimate - b.sum()) <= 4 * math.sqrt(99 * (b ** 2).sum())


def test_forecast_holdout_accuracy(spark, folder):
    got = frame(trends.births_forecast_holdout(spark, folder))
    assert len(got) > 0
    assert (got.predicted >= 0).all()
    assert ((got.predicted - got.actual).abs() / got.actual).median() <= 0.10


def totals(folder):
    f = table(folder, "birth_fact")
    t = f.groupby(["state_id", "year"]).births.sum(min_count=1).reset_index()
    return t[t.births.notna()].assign(births=lambda d: d.births.astype("float64"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_trend_fit_matches_least_squares(spark, name):
    folder = data_folder(name)
    got = frame(trends.births_trend_fit(spark, folder)).set_index("state_id")
    t = totals(folder)
    want = {}
    for sid, g in t.groupby("state_id"):
        if len(g) >= 3:
            x, y = g.year.to_numpy(float), g.births.to_numpy(float)
            slope, intercept = np.polyfit(x, y, 1)
            ss = ((y - y.mean()) ** 2).sum()
            r2 = None if ss == 0 else 1 - ((y - (slope * x + intercept)) ** 2).sum() / ss
            want[sid] = (len(g), slope, intercept, r2)
    assert set(got.index) == set(want)
    for sid, (years, slope, intercept, r2) in want.items():
        row = got.loc[sid]
        assert row.years == years
        assert row.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-3)
        if r2 is None:
            assert row.r2 is None or pd.isna(row.r2)
        else:
            assert row.r2 == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_weight_age_regression(spark, small):
    f = table(small, "birth_fact")
    a, w = f.age.astype("float64"), f.weight.astype("float64")
    ok = a.notna() & w.notna() & np.isfinite(a) & np.isfinite(w)
    x, y = a[ok].to_numpy(), w[ok].to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    row = frame(trends.weight_age_regression(spark, small)).iloc[0]
    assert row["rows"] == len(x)
    assert row.slope == pytest.approx(slope, rel=1e-9)
    assert row.intercept == pytest.approx(intercept, rel=1e-9)
    assert row.r2 == pytest.approx(r2, rel=1e-9)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_anomalous_years(spark, name):
    folder = data_folder(name)
    t = totals(folder)
    want = set()
    for sid, g in t.groupby("state_id"):
        mean, sd = g.births.mean(), g.births.std(ddof=0)
        if len(g) >= 4 and sd > 0:
            for _, r in g.iterrows():
                if abs(r.births - mean) > 3 * sd:
                    want.add((sid, int(r.year)))
    got = {(r.state_id, r.year) for r in trends.anomalous_state_years(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_weighted_means_and_extremes(spark, name):
    folder = data_folder(name)
    f = table(folder, "birth_fact")
    f = f.assign(births=f.births.astype("float64"), age=f.age.astype("float64"),
                 weight=f.weight.astype("float64"))
    got = frame(trends.weighted_state_year_means(spark, folder)).set_index(["state_id", "year"])
    for (sid, year), g in f.groupby(["state_id", "year"]):
        ok = g.births.notna() & (g.births > 0) & g.age.notna()
        want = (g.births[ok] * g.age[ok]).sum() / g.births[ok].sum() if ok.any() else None
        have = got.loc[(sid, year), "weighted_age"]
        if want is None:
            assert pd.isna(have)
        else:
            assert have == pytest.approx(want, rel=1e-9)
    means = f.groupby(["year", "state_id"]).agg(mean_age=("age", "mean")).reset_index()
    ext = frame(trends.year_extreme_states(spark, folder)).set_index("year")
    for year, g in means.dropna().groupby("year"):
        best = g.sort_values(["mean_age", "state_id"], ascending=[False, True]).iloc[0]
        assert ext.loc[year, "oldest_state"] == best.state_id
        assert ext.loc[year, "oldest_age"] == pytest.approx(best.mean_age, rel=1e-9)


def test_clusters_cover_every_area(spark, small):
    got = frame(trends.state_clusters_by_education_mix(spark, small))
    f = table(small, "birth_fact")
    positive = f.groupby("state_id").births.sum()
    assert set(got.state_id) == set(positive[positive > 0].index)
    assert got.cluster.nunique() <= 5
    assert (got.distance >= 0).all()
