"""Property tests: the Spark expressions agree with plain-Python statements of the rules on
generated inputs, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from layercake import functions as fx
from layercake.plans import silver as SV

INT32 = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1), st.integers(-50, 50))


def _int32(v):
    return v if v is not None and -(2**31) <= v <= 2**31 - 1 else None


def _trunc_div(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def repair(a, q, p):
    """The measure repair rule, stated directly."""
    expected = None if q is None or p is None else q * abs(p)
    if a is None or a <= 0:
        amount = expected
    elif expected is not None and a != expected:
        amount = expected
    else:
        amount = a
    if p is None or p <= 0:
        price = None if a is None or q is None or q == 0 else _trunc_div(a, q)
    else:
        price = p
    return _int32(amount), q, _int32(price)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(INT32, INT32, INT32), min_size=1, max_size=40))
def test_measure_repair_matches_rule(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    amount, price = fx.repaired_measures("a", "q", "p")
    got = [tuple(r) for r in df.select(amount, "q", price).collect()]
    assert got == [repair(*r) for r in rows]


def parse(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-99999999, 99999999), st.integers(19000101, 20991231)),
                min_size=1, max_size=40))
def test_int_date_parsing_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(fx.parse_int_date("v")).collect()]
    assert got == [parse(v) for v in values]


NAMES = st.sampled_from([None, "Ann", " Ann", "Bob ", "bob"])
CODES = st.sampled_from([None, "M", "s", " f ", "Male", ""])
DATES = st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2019, 1, 5)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from(["K1", "K2", None]), NAMES, NAMES,
                          CODES, CODES, DATES), min_size=1, max_size=30),
       st.integers(1, 6))
def test_silver_customers_ignore_partitioning(spark, rows, parts):
    schema = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, " \
             "cst_marital_status string, cst_gndr string, cst_create_date date"
    df = spark.createDataFrame(rows, schema)
    as_of = dt.datetime(2025, 1, 1)
    one = sorted(map(tuple, SV.silver_customers(df.coalesce(1), as_of).collect()), key=repr)
    many = sorted(map(tuple, SV.silver_customers(df.repartition(parts), as_of).collect()), key=repr)
    assert one == many
    assert len(one) == len({r[0] for r in rows if r[0] is not None})
