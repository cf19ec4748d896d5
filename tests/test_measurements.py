"""Functional-test measurement parsing checked against Python's json module."""

from __future__ import annotations

import json

from ledgerline.plans import measurements as jobs

FIELDS = ("item", "value", "lo", "hi", "unit")


def python_objects(text):
    if text is None:
        return None
    if text.endswith(","):
        text = text[:-1]
    try:
        arr = json.loads("[" + text + "]")
    except ValueError:
        return None
    if not all(isinstance(o, dict) for o in arr):
        return None
    return arr


def field(o, name):
    v = o.get(name)
    if name in ("item", "unit"):
        return v if isinstance(v, str) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def expected_rows(tests, strict=False):
    out = []
    for t in tests:
        arr = python_objects(t.RESULT_JSON)
        if arr is None:
            continue
        if strict and not all(
            set(o) == set(FIELDS) and all(field(o, f) is not None for f in FIELDS) for o in arr
        ):
            continue
        for i, o in enumerate(arr, start=1):
            out.append((t.TEST_ID, t.sn, i, *[field(o, f) for f in FIELDS]))
    return sorted(out, key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_measurements_match_python(spark, sf001):
    tests = spark.read.parquet(f"{sf001}/func_test.parquet").collect()
    got = rows(jobs.test_measurements(spark, sf001))
    assert got == expected_rows(tests)


def test_strict_measurements_match_python(spark, sf001):
    tests = spark.read.parquet(f"{sf001}/func_test.parquet").collect()
    got = rows(jobs.test_measurements_strict(spark, sf001))
    want = expected_rows(tests, strict=True)
    assert got == want
    assert len(want) < len(expected_rows(tests))


def test_value_vectors(spark, sf001):
    tests = spark.read.parquet(f"{sf001}/func_test.parquet").collect()
    want = sorted(
        ((t.TEST_ID, tuple(field(o, "value") for o in python_objects(t.RESULT_JSON)))
         for t in tests if python_objects(t.RESULT_JSON)),
        key=repr,
    )
    got = sorted(((r.TEST_ID, tuple(r["values"])) for r in jobs.test_value_vectors(spark, sf001).collect()), key=repr)
    assert got == want


def test_edge_texts(spark, tmp_path):
    # Made-up measurement texts: trailing comma, truncated, extra field, text value, non-object.
    texts = [
        (1, '{"item":"A","value":1,"lo":0,"hi":2,"unit":"V"},'),
        (2, '{"item":"A","value":1'),
        (3, '{"item":"A","value":1,"lo":0,"hi":2,"unit":"V","probe":"P"}'),
        (4, '{"item":"A","value":"1.5","lo":0,"hi":2,"unit":"V"}'),
        (5, '5,6'),
        (6, None),
    ]
    df = spark.createDataFrame(
        [(i, f"S{i}", None, "T", "PASS", t) for i, t in texts],
        "TEST_ID long, sn string, TEST_TIME timestamp_ntz, TESTER string, RESULT string, RESULT_JSON string",
    )
    folder = str(tmp_path)
    df.write.parquet(f"{folder}/func_test.parquet")
    loose = {r.TEST_ID: r for r in jobs.test_measurements(spark, folder).collect()}
    assert sorted(loose) == [1, 3, 4]
    assert loose[4].value is None and loose[4].lo == 0.0
    strict = {r.TEST_ID for r in jobs.test_measurements_strict(spark, folder).collect()}
    assert strict == {1}
    schema = jobs.measurement_schema(spark, folder).collect()[0]
    assert schema.objects == 3 and "probe" in schema.schema


def test_expand_json_column_infers_nested_structs(spark):
    from ledgerline.functions.json_columns import expand_json_column, inferred_json_schema

    # Made-up JSON rows: a nested object, a missing field, a null and a non-object line.
    rows = [(1, '{"name":"a","address":{"city":"X","state":"Y"},"n":3}'),
            (2, '{"name":"b","address":{"city":"Z"}}'),
            (3, '{"name":null,"n":4.5}'),
            (4, "not json")]
    df = spark.createDataFrame(rows, "id int, doc string")
    ddl = inferred_json_schema(df, "doc")
    assert ddl.startswith("STRUCT<") and "address: STRUCT<city: STRING, state: STRING>" in ddl
    out = {r.id: r for r in expand_json_column(df, "doc").collect()}
    assert out[1].address.city == "X" and out[1].n == 3
    assert out[2].address.state is None and out[2].n is None
    assert out[3].name is None and float(out[3].n) == 4.5
    assert out[4].name is None and out[4].address is None


def test_only_a_final_comma_is_removed(spark, tmp_path):
    # Made-up texts: a comma at the very end, and a comma followed by a line break.
    texts = [(1, '{"item":"A","value":1,"lo":0,"hi":2,"unit":"V"},'),
             (2, '{"item":"A","value":1,"lo":0,"hi":2,"unit":"V"},\n')]
    df = spark.createDataFrame(
        [(i, "S", None, "T", "PASS", t) for i, t in texts],
        "TEST_ID long, sn string, TEST_TIME timestamp_ntz, TESTER string, RESULT string, RESULT_JSON string",
    )
    df.write.parquet(str(tmp_path / "func_test.parquet"))
    got = sorted(r.TEST_ID for r in jobs.test_measurements(spark, str(tmp_path)).collect())
    assert got == [1]


def test_capability_of_small_samples(spark):
    def one(value, item="v"):
        return json.dumps({"item": item, "value": value, "lo": 0.0, "hi": 10.0, "unit": "V"})

    rows = [
        (1, "T1", f"{one(4.0)},{one(6.0)}"), (1, "T1", f"{one(4.0)},{one(6.0)}"), (2, "T1", one(11.0)),
        (3, None, one(5.0)), (4, "T2", f"{one(0.1)},{one(0.1)},{one(0.1)}"), (5, "T2", "no list"), (6, "T2", None),
        (7, "T1", one(None)),
    ]
    got = {r.TESTER: r for r in jobs.capability(spark.createDataFrame(rows, "TEST_ID long, TESTER string, RESULT_JSON string")).collect()}
    assert {k: (r.n, r.outside) for k, r in got.items()} == {"T1": (3, 1), None: (1, 0), "T2": (3, 0)}
    assert got[None].stddev is None and got[None].cpk is None and got["T2"].cpk is None
    assert abs(got["T1"].mean - 7) < 1e-9 and abs(got["T1"].stddev - 13 ** 0.5) < 1e-9
    assert abs(got["T1"].cpk - 3 / (3 * 13 ** 0.5)) < 1e-9


def test_texts_are_parsed_once_and_refused_tests_stored(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.measurements import binds_strictly, measurement_array
    from ledgerline.session import latest_version

    # Made-up measurement texts: a good one, an extra field, a broken text and none.
    good = '{"item":"A","value":1,"lo":0,"hi":2,"unit":"V"}'
    rows = [(1, "S", good), (2, "S", good[:-1] + ',"probe":"P"}'), (3, "S", good[:-1]), (4, "S", None)]
    tests = spark.createDataFrame(rows, "TEST_ID long, sn string, RESULT_JSON string")
    parsed = tests.select("*", measurement_array(F.col("RESULT_JSON")).alias("_arr"))
    judged = jobs.judged_tests(parsed, binds_strictly(F.col("_arr")))
    plan = judged._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") + plan.count("parse_json") == 1, plan
    assert [r.TEST_ID for r in jobs._load(judged, "parsed_once").collect()] == [1]
    stored = spark.read.parquet(latest_version(spark, "measurements", "parsed_once")).where("not accepted")
    assert {r.TEST_ID: (r.RESULT_JSON, r.reason) for r in stored.collect()} == {
        2: (rows[1][2], "unexpected fields or kinds"), 3: (rows[2][2], "not a list of JSON objects"), 4: (None, "no text"),
    }
