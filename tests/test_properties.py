"""Property tests: the Spark rules against plain-Python models on random rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions import derived_price, parse_yyyymmdd, repaired_amount
from ledgerline.operators import latest_per_key

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_int = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


def model_amount(a, q, p):
    expected = None if q is None or p is None else q * abs(p)
    if a is None or a <= 0 or (expected is not None and a != expected):
        return expected
    return a


def model_price(a, q, p):
    if p is None or p <= 0:
        if a is None or q is None or q == 0:
            return None
        return int(a / q)   # truncation toward zero
    return p


def model_date(v):
    if v is None or v <= 0 or len(str(v)) != 8:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.tuples(small_int, small_int, small_int), min_size=1, max_size=40))
def test_repairs_match_model(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    got = [tuple(r) for r in df.select(repaired_amount("a", "q", "p"), derived_price("a", "q", "p")).collect()]
    assert got == [(model_amount(*r), model_price(*r)) for r in rows]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-99999999, max_value=999999999),
                          st.integers(min_value=19000101, max_value=20991231)), min_size=1, max_size=60))
def test_dates_match_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d int")
    assert [r[0] for r in df.select(parse_yyyymmdd("d")).collect()] == [model_date(v) for v in values]


day = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 1, 5)))
text = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "B"]))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=4)), day, text, text),
                min_size=1, max_size=40))
def test_latest_per_key_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "k int, d date, x string, y string")
    got = Counter(tuple(r) for r in latest_per_key(df, ["k"], ["d"]).collect())

    def rank(r):
        # Descending with NULLs last on each of d, x, y.
        return tuple((v is not None, v) if v is not None else (False,) for v in r[1:])

    best = {}
    for r in rows:
        if r[0] is not None and (r[0] not in best or rank(r) > rank(best[r[0]])):
            best[r[0]] = r
    assert got == Counter(best.values())


def model_version(versions, number, d):
    """Brute force: the version a fact resolves to, or None."""
    mine = [v for v in versions if v[1] == number]
    if d is None:
        open_keys = [k for k, _, f, t in mine if t is None]
        return min(open_keys) if open_keys else None
    inside = [k for k, _, f, t in mine if f is not None and f <= d and (t is None or d <= t)]
    if inside:
        return min(inside)
    starts = [f for _, _, f, _ in mine if f is not None]
    if starts and d < min(starts):
        return min(k for k, _, f, _ in mine if f == min(starts))
    return None


span_day = st.dates(min_value=dt.date(2019, 12, 1), max_value=dt.date(2022, 2, 1))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), span_day),
                          st.one_of(st.none(), span_day)), min_size=1, max_size=8),
       st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.one_of(st.none(), span_day)), min_size=1, max_size=15))
def test_version_lookup_matches_brute_force(spark, versions, facts):
    from ledgerline.operators import lookup_version_key

    dim_rows = [(i + 1, n, f, t) for i, (n, f, t) in enumerate(versions)]
    fact_rows = [(i, n, d) for i, (n, d) in enumerate(facts)]
    dim = spark.createDataFrame(dim_rows, "product_key bigint, product_number string, valid_from date, valid_to date")
    fdf = spark.createDataFrame(fact_rows, "id int, pn string, d date")
    got = {r["id"]: r["product_key"] for r in lookup_version_key(fdf, dim, "pn", "d").collect()}
    expected = {i: model_version(dim_rows, n, d) for i, n, d in fact_rows}
    assert got == {i: k for i, k in expected.items() if k is not None}
