"""Property tests: round trips and counting laws over generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.nest import nest_rows
from ledgerline.plans.trace import serial_pairs

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text values made up for the test: quotes, commas, parentheses, Chinese, spaces and the word null.
text = st.text(alphabet=list("ab,'() 月上午下null0123456789"), min_size=0, max_size=8)
value = st.one_of(st.none(), text, st.integers(-10**6, 10**6).map(str))
column = st.from_regex(r"[A-Z][A-Z0-9_]{0,6}", fullmatch=True)


def render(table: str, row: dict) -> bytes:
    def lit(v):
        if v is None:
            return "null"
        if v.lstrip("-").isdigit():
            return v
        return "'" + v.replace("'", "''") + "'"

    cols = ",".join(row)
    vals = ",".join(lit(v) for v in row.values())
    return f"Insert into {table} ({cols}) values ({vals});".encode("gbk")


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 50), st.text(max_size=3)), min_size=1, max_size=40))
def test_nest_then_explode_keeps_every_child(spark, rows):
    df = spark.createDataFrame(rows, "k int, id int, v string")
    nested = nest_rows(df, "k", "children", ["id", "v"], sort_first="id")
    back = nested.select("k", F.explode("children").alias("c")).select("k", "c.id", "c.v")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    for r in nested.collect():
        ids = [c.id for c in r.children]
        assert ids == sorted(ids)


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["P1", "P2", "P3"]), st.from_regex(r"B[0-9]{1,3}", fullmatch=True)),
             max_size=30, unique_by=lambda t: t[1]),
    st.lists(st.tuples(st.sampled_from(["P1", "P2", "P4"]), st.from_regex(r"M[0-9]{1,3}", fullmatch=True)), max_size=30),
)
def test_serial_pairs_count_is_the_shorter_side(spark, units, marks):
    u = spark.createDataFrame(units, "m_pid string, sn string") if units else spark.createDataFrame([], "m_pid string, sn string")
    m = spark.createDataFrame(marks, "panelid string, sn string") if marks else spark.createDataFrame([], "panelid string, sn string")
    got = {}
    for r in serial_pairs(u, m).collect():
        got[r.panel] = got.get(r.panel, 0) + 1
    for p in {"P1", "P2", "P3", "P4"}:
        n = sum(1 for x in units if x[0] == p)
        k = sum(1 for x in marks if x[0] == p)
        assert got.get(p, 0) == min(n, k)


ORACLE_PARTS = st.tuples(
    st.integers(0, 35), st.integers(0, 14), st.integers(0, 99), st.integers(0, 14), st.integers(0, 61),
    st.integers(0, 61), st.text(alphabet="0123456789", min_size=1, max_size=9), st.sampled_from(["上午", "下午"]),
    st.booleans(),
)


def oracle_text(parts):
    d, m, y, h, mi, s, frac, marker, space = parts
    return f"{d:02d}-{m}月{' ' if space else ''}-{y:02d} {h:02d}.{mi:02d}.{s:02d}.{frac} {marker}"


def python_time(parts):
    import datetime as dt

    d, m, y, h, mi, s, _, marker, _ = parts
    if not (1 <= m <= 12 and 0 <= h <= 12 and 0 <= mi <= 59 and 0 <= s <= 59):
        return None
    try:
        return dt.datetime(2000 + y, m, d, h % 12 + (12 if marker == "下午" else 0), mi, s)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(ORACLE_PARTS, min_size=1, max_size=25))
def test_oracle_time_parse_matches_python(spark, parts):
    from ledgerline.plans.retail import order_time_columns

    df = spark.createDataFrame([(i, oracle_text(p)) for i, p in enumerate(parts)], "i int, ORDER_DATE string")
    got = {r.i: (r.order_pdate, r.bad_date) for r in order_time_columns(df).collect()}
    for i, p in enumerate(parts):
        want = python_time(p)
        assert got[i] == (want, want is None), (oracle_text(p), got[i])


@SETTINGS
@given(st.lists(st.one_of(
    st.none(), st.text(alphabet=" +-.0123456789x,e\n", max_size=8), st.floats(allow_nan=False, allow_infinity=False).map(str)
), min_size=1, max_size=30))
def test_numeric_text_matches_python(spark, values):
    import re

    from ledgerline.functions.numbers import DECIMAL_NUMERAL, text_to_double

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", text_to_double("v").alias("d")).collect()}
    for i, v in enumerate(values):
        pattern = DECIMAL_NUMERAL.replace("\\z", "\\Z")
        want = float(v.strip()) if v is not None and re.search(pattern, v) else None
        assert got[i] == want, (v, got[i], want)
