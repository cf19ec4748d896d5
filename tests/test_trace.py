from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import reference_sql, trace
from tests.oracle import assert_same_rows

CHECKED = ["unit_panel", "unit_work_orders", "panel_serial_pairs", "remapped_units", "defect_pareto", "late_uploads"]


@pytest.mark.parametrize("name", CHECKED)
def test_trace_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(trace, name)(spark, sf001), reference_sql(name), sf001)


def test_unit_trace_invariants(spark, sf001):
    docs = trace.unit_trace(spark, sf001).cache()
    n = docs.count()
    assert docs.select("m_sn").distinct().count() == n
    assert docs.where(F.col("obj_fix").isNull()).count() == 0
    stubs = docs.where(F.col("obj_aoi").isNull())
    assert stubs.where(F.col("sn").isNotNull() | F.col("m_pid").isNotNull() | F.col("wo_obj").isNotNull()).count() == 0
    units = trace.unit_panel(spark, sf001).count()
    assert docs.where(F.col("obj_aoi").isNotNull()).count() <= units
    tests = spark.read.parquet(f"{sf001}/func_test.parquet").where(F.col("sn").isNotNull())
    attached = docs.select(F.explode("obj_ft")).count()
    assert attached == tests.count()
    docs.unpersist()


def test_serial_pairs_example(spark):
    units = spark.createDataFrame([("9", "P"), ("10", "P"), ("11", "P")], "sn string, m_pid string")
    marks = spark.createDataFrame([("P", "a"), ("P", "b")], "panelid string, sn string")
    got = sorted((r.old_sn, r.new_sn) for r in trace.serial_pairs(units, marks).collect())
    assert got == [("10", "a"), ("11", "b")]


def test_yield_and_rework_shapes(spark, sf001):
    fpy = trace.first_pass_yield(spark, sf001).collect()
    assert fpy and all(0 <= r["yield"] <= 1 and r.first_pass <= r.tested for r in fpy)
    rw = trace.rework_units(spark, sf001).collect()
    assert rw and all(r.fixes >= 1 for r in rw)


def test_unit_cycle_time(spark, sf001):
    rows = trace.unit_cycle_time(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.first_inspection is not None and r.last_test is not None
        assert abs(r.hours - (r.last_test - r.first_inspection).total_seconds() / 3600) < 1e-9


def python_unit_trace(spark, folder):
    """Unit documents rebuilt in plain Python from the raw tables, following the job's rules."""
    insp = spark.read.parquet(f"{folder}/inspection.parquet").collect()
    units = {}
    for r in insp:
        if r.sn is not None:
            units.setdefault(r.sn, {"AOI": [], "SPI": []}).setdefault(r.STATION, []).append(r)
    docs = {}
    for sn, u in units.items():
        aoi = sorted(u["AOI"], key=lambda r: (r.INSPECT_TIME, r.INSP_ID))
        spi = sorted(u["SPI"], key=lambda r: (r.INSPECT_TIME, r.INSP_ID))
        aoi_p = [r.panelId for r in aoi if r.panelId is not None]
        spi_p = [r.panelId for r in spi if r.panelId is not None]
        pid = aoi_p[-1] if aoi_p else (spi_p[0] if spi_p else None)
        wo = aoi[0].workOrder if aoi else (spi[0].workOrder if spi else None)
        docs[sn] = {"sn": sn, "m_pid": pid, "wo": wo, "aoi": aoi, "spi": spi}
    marks = {}
    for r in spark.read.parquet(f"{folder}/process_rec.parquet").collect():
        if r.panelid is not None:
            marks.setdefault(r.panelid, []).append(r.sn)
    by_panel = {}
    for d in docs.values():
        if d["m_pid"] is not None:
            by_panel.setdefault(d["m_pid"], []).append(d["sn"])
    new_sn = {}
    for p, sns in by_panel.items():
        for old, new in zip(sorted(sns), sorted(marks.get(p, []))):
            new_sn[old] = new
    final = {}
    for sn in sorted(docs):
        m = new_sn.get(sn, sn)
        if m not in final:
            final[m] = dict(docs[sn], m_sn=m)
    tests, fixes = {}, {}
    for r in spark.read.parquet(f"{folder}/func_test.parquet").collect():
        tests.setdefault(r.sn, []).append(r)
    for r in spark.read.parquet(f"{folder}/fix_rec.parquet").collect():
        fixes.setdefault(r.SN, []).append(r)
    for key in set(tests) | set(fixes):
        final.setdefault(key, {"sn": None, "m_pid": None, "wo": None, "aoi": None, "spi": None, "m_sn": key})
    for m, d in final.items():
        d["ft"] = sorted(tests.get(m, []), key=lambda r: (r.TEST_TIME, r.TEST_ID))
        if d["aoi"] is None and m not in tests:
            d["ft"] = None
        d["fix"] = fixes.get(m, [])
    return final


def test_yield_and_rework_match_python(spark, sf001):
    docs = python_unit_trace(spark, sf001)
    want_yield = {}
    for d in docs.values():
        if d["ft"] and d["wo"] is not None:
            w = want_yield.setdefault(d["wo"], [0, 0, 0])
            w[0] += 1
            w[1] += d["ft"][0].RESULT == "PASS"
            w[2] += d["ft"][-1].RESULT == "PASS"
    got_yield = {r.wo: [r.tested, r.first_pass, r.final_pass] for r in trace.first_pass_yield(spark, sf001).collect()}
    assert got_yield == want_yield

    want_rework = {}
    for m, d in docs.items():
        if d["fix"]:
            ft = d["ft"] or []
            last_fix = max(f.FIX_TIME for f in d["fix"])
            want_rework[m] = (
                len(d["fix"]), len(ft), ft[-1].RESULT if ft else None,
                any(t.TEST_TIME > last_fix for t in ft), d["aoi"] is None,
            )
    got_rework = {r.m_sn: (r.fixes, r.tests, r.last_result, r.tested_after_fix, r.stub)
                  for r in trace.rework_units(spark, sf001).collect()}
    assert got_rework == want_rework


def test_inspection_pass_rate_matches_sql(spark, sf001):
    from ledgerline.plans import reference_sql
    from tests.oracle import assert_same_rows

    assert_same_rows(trace.inspection_pass_rate(spark, sf001), reference_sql("inspection_pass_rate"), sf001)


def test_cycle_time_matches_python(spark, sf001):
    docs = python_unit_trace(spark, sf001)
    want = {}
    for m, d in docs.items():
        if d["aoi"] is not None and d["ft"]:
            first = min(r.INSPECT_TIME for r in d["aoi"] + d["spi"])
            last = max(t.TEST_TIME for t in d["ft"])
            want[m] = (first, last)
    got = {r.m_sn: (r.first_inspection, r.last_test) for r in trace.unit_cycle_time(spark, sf001).collect()}
    assert got == want


def test_work_order_lists_distinguish_null_and_empty(spark, sf001):
    from collections import Counter

    codes = Counter(r.WO_CODE for r in spark.read.parquet(f"{sf001}/work_order.parquet").collect())
    rows = trace.unit_trace(spark, sf001).where(F.col("obj_aoi").isNotNull()).select("wo", "wo_obj").collect()
    kinds = Counter()
    for r in rows:
        if r.wo is None:
            assert r.wo_obj is None
            kinds["null"] += 1
        else:
            assert len(r.wo_obj) == codes.get(r.wo, 0)
            assert all(w.WO_CODE == r.wo for w in r.wo_obj)
            kinds["empty" if not r.wo_obj else "found"] += 1
    assert kinds["null"] and kinds["found"]


@pytest.mark.parametrize("name", ["suspect_panels", "work_order_progress"])
@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_panel_and_order_reports_match_sql(spark, data_root, name, table_set):
    folder = str(data_root / table_set)
    assert_same_rows(getattr(trace, name)(spark, folder), reference_sql(name), folder, places=6)


def test_serial_pairs_do_not_depend_on_shuffle_reuse(spark, sf001):
    reused = sorted(map(tuple, trace.panel_serial_pairs(spark, sf001).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(map(tuple, trace.panel_serial_pairs(spark, sf001).collect())) == reused
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("name", ["trace_breaks", "failure_factors"])
@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_breaks_and_factors_match_sql(spark, data_root, name, table_set):
    folder = str(data_root / table_set)
    assert assert_same_rows(getattr(trace, name)(spark, folder), reference_sql(name), folder, places=6)


def test_listed_breaks_are_all_that_the_unit_trace_lacks(spark, sf001):
    breaks = {r.sn: r for r in trace.trace_breaks(spark, sf001).collect()}
    boards = {r.sn: r for r in trace.remapped_units(spark, sf001).collect()}
    traced = {r.sn: r.m_sn for r in trace.unit_trace(spark, sf001).where(F.col("obj_aoi").isNotNull()).select("sn", "m_sn").collect()}
    assert traced.keys() == {sn for sn in boards if sn not in breaks or breaks[sn].reason != "serial_taken"}
    assert all(row.paired and traced[sn] == row.m_sn for sn, row in boards.items() if sn not in breaks)
