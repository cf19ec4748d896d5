"""Board traceability: one history document per manufactured unit.

Inspections (solder paste ``SPI`` and optical ``AOI``) know a board by its
tracking code; laser marking binds each board of a panel to its final serial,
which functional test and repair use. The unit trace groups inspections by
tracking code, resolves the board's panel and work order, pairs tracking codes
with final serials panel by panel, and attaches tests and repairs by serial.

Records are nested as arrays of structs ordered by time then id. Grouping keys
are serials and panel ids, whose groups are bounded by re-inspections and
panel size; NULL keys are removed before any grouping so they never pile up
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import micros_between
from ledgerline.operators.nest import first_per_key, nest_rows
from ledgerline.session import fresh_path, materialized, read_table

AOI = "AOI"
SPI = "SPI"
PASS = "PASS"
LATE_AFTER_SECONDS = 3600
# Names the row that counts all boards while factors of failure are counted.
ALL_BOARDS = "all"


def _inspections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inspection")


def _ordered_record(df: DataFrame, time_col: str, id_col: str) -> Column:
    return F.struct(F.col(time_col), F.col(id_col), F.struct(*[F.col(c) for c in df.columns]).alias("r"))


def _sorted_records(df: DataFrame, when: Column, time_col: str, id_col: str) -> Column:
    """Records matching ``when``, ordered by time then id, as an array of the row structs."""
    collected = F.sort_array(F.collect_list(F.when(when, _ordered_record(df, time_col, id_col))))
    return F.transform(collected, lambda e: e["r"])


def unit_rows(insp: DataFrame, with_records: bool = False) -> DataFrame:
    """One row per non-NULL tracking code with its panel (m_pid) and work order (wo).

    m_pid is the last non-NULL AOI panel, else the first non-NULL SPI panel. wo
    is the work order of the first AOI record, or of the first SPI record when
    there is no AOI record, with no fallback when that value is NULL.
    """
    units = insp.where(F.col("sn").isNotNull())
    is_aoi = F.col("STATION") == AOI
    is_spi = F.col("STATION") == SPI
    order = [F.col("INSPECT_TIME"), F.col("INSP_ID")]
    aggs = [
        F.count(F.when(is_aoi, 1)).alias("aoi_records"),
        F.count(F.when(is_spi, 1)).alias("spi_records"),
        F.max(F.when(is_aoi & F.col("panelId").isNotNull(), F.struct(*order, F.col("panelId")))).alias("_last_aoi_panel"),
        F.min(F.when(is_spi & F.col("panelId").isNotNull(), F.struct(*order, F.col("panelId")))).alias("_first_spi_panel"),
        F.min(F.when(is_aoi, F.struct(*order, F.col("workOrder")))).alias("_first_aoi"),
        F.min(F.when(is_spi, F.struct(*order, F.col("workOrder")))).alias("_first_spi"),
    ]
    if with_records:
        aggs += [
            _sorted_records(insp, is_aoi, "INSPECT_TIME", "INSP_ID").alias("obj_aoi"),
            _sorted_records(insp, is_spi, "INSPECT_TIME", "INSP_ID").alias("obj_spi"),
        ]
    grouped = units.groupBy("sn").agg(*aggs)
    wo = F.when(F.col("_first_aoi").isNotNull(), F.col("_first_aoi.workOrder")).otherwise(F.col("_first_spi.workOrder"))
    return grouped.withColumns({
        "m_pid": F.coalesce(F.col("_last_aoi_panel.panelId"), F.col("_first_spi_panel.panelId")),
        "wo": wo,
    }).drop("_last_aoi_panel", "_first_spi_panel", "_first_aoi", "_first_spi")


def unit_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Per inspected board: AOI and SPI record counts and the resolved panel."""
    return unit_rows(_inspections(spark, folder)).select("sn", "aoi_records", "spi_records", "m_pid")


def work_order_counts(work_orders: DataFrame) -> DataFrame:
    return work_orders.where(F.col("WO_CODE").isNotNull()).groupBy("WO_CODE").agg(F.count(F.lit(1)).alias("wo_rows"))


def unit_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per inspected board: its work order and how many work-order rows carry that code."""
    units = unit_rows(_inspections(spark, folder)).select("sn", "wo")
    counts = work_order_counts(read_table(spark, folder, "work_order"))
    joined = units.join(counts, units["wo"] == counts["WO_CODE"], "left")
    return joined.select(
        "sn", "wo", F.when(F.col("wo").isNotNull(), F.coalesce(F.col("wo_rows"), F.lit(0))).alias("wo_rows")
    )


def serial_pairs(units: DataFrame, marks: DataFrame) -> DataFrame:
    """Per panel, tracking codes and marked serials, each sorted as text, paired by position.

    Pairs run up to the shorter list; repeated marked serials each take a
    position; NULL panels never pair. A panel holds a handful of boards, so each is
    numbered in one task.
    """
    position = F.row_number().over(Window.partitionBy("panel").orderBy("code"))
    old = units.where(F.col("m_pid").isNotNull()).select(F.col("m_pid").alias("panel"), F.col("sn").alias("code"))
    old = old.withColumn("pos", position).withColumnRenamed("code", "old_sn")
    new = marks.where(F.col("panelid").isNotNull()).select(F.col("panelid").alias("panel"), F.col("sn").alias("code"))
    new = new.withColumn("pos", position).withColumnRenamed("code", "new_sn")
    return old.join(new, ["panel", "pos"]).select("panel", "pos", "old_sn", "new_sn")


def panel_serial_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel's tracking codes paired with its laser-marked serials by sorted position."""
    units = unit_rows(_inspections(spark, folder)).select("sn", "m_pid")
    return serial_pairs(units, read_table(spark, folder, "process_rec"))


def remap(units: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds m_sn (the paired final serial, else the tracking code) and ``paired``."""
    p = pairs.select(F.col("old_sn").alias("sn"), "new_sn")
    joined = units.join(p, "sn", "left")
    return joined.withColumns({
        "m_sn": F.coalesce(F.col("new_sn"), F.col("sn")),
        "paired": F.col("new_sn").isNotNull(),
    }).drop("new_sn")


def remapped_units(spark: SparkSession, folder: str) -> DataFrame:
    """Every inspected board with its final serial where a pair exists."""
    units = unit_rows(_inspections(spark, folder)).select("sn", "m_pid")
    pairs = serial_pairs(units, read_table(spark, folder, "process_rec"))
    return remap(units, pairs).select("sn", "m_sn", "paired")


def unit_trace_frame(spark: SparkSession, folder: str) -> DataFrame:
    """One history document per unit.

    Columns: m_sn (final serial, else tracking code), sn (tracking code), m_pid,
    wo, obj_aoi, obj_spi, wo_obj (work-order rows of wo: NULL when wo is NULL,
    [] when none match), obj_ft and obj_fix (tests and repairs by serial).
    Units that end up sharing a serial collapse to the one with the smallest
    tracking code. A serial known only to tests or repairs gets a stub
    document with just m_sn and its records; on stubs the inspection fields are
    NULL, while obj_fix is never NULL.
    """
    insp = _inspections(spark, folder)
    units = unit_rows(insp, with_records=True)
    pairs = serial_pairs(units.select("sn", "m_pid"), read_table(spark, folder, "process_rec"))
    units = remap(units, pairs)

    wo = read_table(spark, folder, "work_order").where(F.col("WO_CODE").isNotNull())
    wo_lists = nest_rows(wo, "WO_CODE", "wo_obj", wo.columns, sort_key=F.struct(*[F.col(c) for c in wo.columns]))
    units = units.join(wo_lists, units["wo"] == wo_lists["WO_CODE"], "left").drop("WO_CODE")
    units = units.withColumn(
        "wo_obj", F.when(F.col("wo").isNotNull(), F.coalesce("wo_obj", F.array().cast(wo_lists.schema["wo_obj"].dataType)))
    )

    first = Window.partitionBy("m_sn").orderBy("sn")
    units = units.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn", "paired")

    ft = read_table(spark, folder, "func_test").where(F.col("sn").isNotNull())
    ft_lists = nest_rows(ft, "sn", "obj_ft", ft.columns, sort_key=F.struct("TEST_TIME", "TEST_ID"))
    ft_lists = ft_lists.withColumnRenamed("sn", "_ft_sn")
    docs = units.join(ft_lists, units["m_sn"] == ft_lists["_ft_sn"], "full")
    docs = docs.withColumns({
        "m_sn": F.coalesce("m_sn", "_ft_sn"),
        "obj_ft": F.coalesce("obj_ft", F.array().cast(ft_lists.schema["obj_ft"].dataType)),
    }).drop("_ft_sn")

    fix = read_table(spark, folder, "fix_rec").where(F.col("SN").isNotNull())
    fix_lists = nest_rows(fix, "SN", "obj_fix", fix.columns, sort_key=F.struct("FIX_TIME", "FIX_ID"))
    fix_lists = fix_lists.withColumnRenamed("SN", "_fix_sn")
    docs = docs.join(fix_lists, docs["m_sn"] == fix_lists["_fix_sn"], "full")
    docs = docs.withColumns({
        "m_sn": F.coalesce("m_sn", "_fix_sn"),
        "obj_fix": F.coalesce("obj_fix", F.array().cast(fix_lists.schema["obj_fix"].dataType)),
    }).drop("_fix_sn")
    return docs.select("m_sn", "sn", "m_pid", "wo", "obj_aoi", "obj_spi", "wo_obj", "obj_ft", "obj_fix")


def unit_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The unit history documents (see ``unit_trace_frame``)."""
    return unit_trace_frame(spark, folder)


def first_pass_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per work order: tested units, units passing their first test and their last test, yield."""
    docs = unit_trace_frame(spark, folder).where((F.size("obj_ft") > 0) & F.col("wo").isNotNull())
    first_ok = F.element_at("obj_ft", 1)["RESULT"] == PASS
    last_ok = F.element_at("obj_ft", -1)["RESULT"] == PASS
    out = docs.groupBy("wo").agg(
        F.count(F.lit(1)).alias("tested"),
        F.count(F.when(first_ok, 1)).alias("first_pass"),
        F.count(F.when(last_ok, 1)).alias("final_pass"),
    )
    return out.withColumn("yield", F.col("first_pass") / F.col("tested"))


def rework_units(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired units: repair and test counts, last test result, retest after repair, stub flag."""
    docs = unit_trace_frame(spark, folder).where(F.size("obj_fix") > 0)
    tests = F.coalesce(F.size("obj_ft"), F.lit(0))
    last_fix = F.array_max(F.transform("obj_fix", lambda r: r["FIX_TIME"]))
    return docs.select(
        "m_sn",
        F.size("obj_fix").cast("bigint").alias("fixes"),
        F.when(F.col("obj_ft").isNull(), 0).otherwise(tests).cast("bigint").alias("tests"),
        F.when(F.size("obj_ft") > 0, F.element_at("obj_ft", -1)["RESULT"]).alias("last_result"),
        F.coalesce(F.exists("obj_ft", lambda r: r["TEST_TIME"] > last_fix), F.lit(False)).alias("tested_after_fix"),
        F.col("obj_aoi").isNull().alias("stub"),
    )


def defect_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Per work order, AOI defect codes by frequency with share and rank."""
    aoi = _inspections(spark, folder).where((F.col("STATION") == AOI) & F.col("workOrder").isNotNull())
    # Rows sharing an INSP_ID are copies, so a row-level distinct keeps each record once.
    once = aoi.select("INSP_ID", "workOrder", "DEFECT_CODES").distinct()
    codes = once.select("workOrder", F.explode("DEFECT_CODES").alias("code"))
    counted = codes.groupBy("workOrder", "code").agg(F.count(F.lit(1)).alias("occurrences"))
    per_wo = Window.partitionBy("workOrder")
    ranked = Window.partitionBy("workOrder").orderBy(F.col("occurrences").desc(), F.col("code").asc_nulls_last())
    return counted.select(
        "workOrder", "code", "occurrences",
        (F.col("occurrences") / F.sum("occurrences").over(per_wo)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and inspection day: records, late arrivals (over an hour), largest delay."""
    insp = _inspections(spark, folder)
    delay_us = micros_between("INSPECT_TIME", "UPLOAD_TIME")
    once = insp.groupBy("MACHINE", F.to_date("INSPECT_TIME").alias("day"), "INSP_ID").agg(
        F.max(delay_us).alias("_delay_us")
    )
    return once.groupBy("MACHINE", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_delay_us") > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("late"),
        F.floor(F.max("_delay_us") / 1_000_000).cast("bigint").alias("max_delay_s"),
    )


def unit_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per inspected and tested unit: first inspection, last functional test and hours between."""
    docs = unit_trace_frame(spark, folder).where(F.col("obj_aoi").isNotNull() & (F.size("obj_ft") > 0))
    first_seen = F.least(
        F.array_min(F.transform("obj_aoi", lambda r: r["INSPECT_TIME"])),
        F.array_min(F.transform("obj_spi", lambda r: r["INSPECT_TIME"])),
    )
    last_test = F.array_max(F.transform("obj_ft", lambda r: r["TEST_TIME"]))
    out = docs.select("m_sn", "sn", "wo", first_seen.alias("first_inspection"), last_test.alias("last_test"))
    hours = micros_between("first_inspection", "last_test") / F.lit(3_600_000_000.0)
    return out.withColumn("hours", hours)


def inspection_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """First-inspection pass rate per machine, station and day.

    Each board counts once per station, through its first record there (by
    time, then id), so re-inspections do not inflate the yield. The pick is a
    partial top-1 per board before the shuffle; NULL serials are left out.
    """
    insp = _inspections(spark, folder).where(F.col("sn").isNotNull())
    first = first_per_key(
        insp.select("sn", "STATION", "MACHINE", "INSPECT_TIME", "INSP_ID", "RESULT"),
        ["sn", "STATION"], ["INSPECT_TIME", "INSP_ID"],
    )
    passed = F.upper(F.col("RESULT")) == PASS
    out = first.groupBy("MACHINE", "STATION", F.to_date("INSPECT_TIME").alias("day")).agg(
        F.count(F.lit(1)).alias("boards"), F.count(F.when(passed, 1)).alias("first_pass")
    )
    return out.withColumn("pass_rate", F.col("first_pass") / F.col("boards"))


def latest_results(tests: DataFrame) -> DataFrame:
    """Per tested serial, the result of its latest functional test (by time, then id)."""
    return tests.groupBy("sn").agg(F.max_by("RESULT", F.struct("TEST_TIME", "TEST_ID")).alias("last_result"))


def suspect_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Boards to hold back: another board of their panel failed its last functional test.

    A panel's boards went through the oven together, so one failure casts doubt on the rest.
    """
    boards = read_table(spark, folder, "process_rec").where(F.col("panelid").isNotNull()).select("panelid", "sn").distinct()
    tested = boards.join(latest_results(read_table(spark, folder, "func_test")), "sn", "left")
    failed = F.coalesce((F.col("last_result") == "FAIL").cast("long"), F.lit(0))
    others = F.sum(failed).over(Window.partitionBy("panelid")) - failed
    return tested.select("panelid", "sn", others.alias("failed_others"), "last_result").where("failed_others > 0")


def work_order_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per work-order row, the planned quantity against boards inspected, tested and passed."""
    units = unit_rows(_inspections(spark, folder)).select("sn", "m_pid", "wo")
    pairs = serial_pairs(units.select("sn", "m_pid"), read_table(spark, folder, "process_rec"))
    serials = remap(units.where(F.col("wo").isNotNull()), pairs).groupBy("wo", "m_sn").agg(F.count(F.lit(1)).alias("boards"))
    latest = latest_results(read_table(spark, folder, "func_test")).withColumnRenamed("sn", "m_sn")
    counts = serials.join(latest, "m_sn", "left").groupBy("wo").agg(
        F.sum("boards").alias("inspected"), F.count("last_result").alias("tested"),
        F.count(F.when(F.col("last_result") == "PASS", 1)).alias("passed"),
    )
    orders = read_table(spark, folder, "work_order").select("WO_CODE", "STATUS", "PLAN_QTY")
    done = orders.join(counts, orders["WO_CODE"] == counts["wo"], "left").drop("wo").na.fill(
        0, subset=["inspected", "tested", "passed"]
    )
    return done.withColumn("progress", F.when(F.col("PLAN_QTY") != 0, F.col("passed") / F.col("PLAN_QTY")))


def trace_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Inspected boards whose history can't be followed to a final serial of their own, with the reason.

    ``serial_taken``: a board with a smaller tracking code ends up under the same serial, and
    the unit trace keeps that one. ``no_panel``: the inspections name no panel.
    ``panel_not_marked``: laser marking has no record of the panel. ``no_serial_left``: the
    panel has fewer marked serials than boards.
    """
    units = unit_rows(_inspections(spark, folder)).select("sn", "m_pid")
    marks = read_table(spark, folder, "process_rec")
    boards = remap(units, serial_pairs(units, marks))
    marked = marks.where(F.col("panelid").isNotNull()).select(F.col("panelid").alias("_marked")).distinct()
    boards = boards.withColumn("_first", F.min("sn").over(Window.partitionBy("m_sn")))
    reason = (
        F.when(F.col("sn") > F.col("_first"), "serial_taken")
        .when(F.col("m_pid").isNull(), "no_panel")
        .when(F.col("_marked").isNull(), "panel_not_marked")
        .when(~F.col("paired"), "no_serial_left")
    )
    judged = boards.join(marked, boards["m_pid"] == marked["_marked"], "left").withColumn("reason", reason)
    return judged.where(F.col("reason").isNotNull()).select("sn", "m_pid", "m_sn", "reason")


def failure_factors(spark: SparkSession, folder: str) -> DataFrame:
    """What boards that fail the functional test have in common."""
    return factors_of_failure(unit_trace_frame(spark, folder))


def factors_of_failure(units: DataFrame) -> DataFrame:
    """``factor, value, boards, failed, fail_rate, lift`` over unit history documents.

    A factor is a machine, tester, defect code, work order, model or line that a tested board
    came across; each board counts once for it. ``lift`` compares the share of failed boards
    with that of all boards. The counts are stored first, as the share of all boards comes from
    the same pass.
    """
    values = {
        "machine": F.concat(F.transform("obj_aoi", lambda r: r["MACHINE"]), F.transform("obj_spi", lambda r: r["MACHINE"])),
        "tester": F.transform("obj_ft", lambda r: r["TESTER"]),
        "defect": F.flatten(F.transform("obj_aoi", lambda r: F.coalesce(r["DEFECT_CODES"], F.array().cast("array<string>")))),
        "work_order": F.array("wo"),
        "model": F.transform("wo_obj", lambda r: r["MODEL"]),
        "line": F.transform("wo_obj", lambda r: r["LINE_CODE"]),
        ALL_BOARDS: F.array(F.lit("")),
    }
    tested = units.where(F.col("obj_aoi").isNotNull() & (F.size("obj_ft") > 0)).select(
        F.exists("obj_ft", lambda r: F.coalesce(r["RESULT"] == "FAIL", F.lit(False))).alias("failed"),
        F.array(*[F.struct(F.lit(name).alias("factor"), F.array_distinct(v).alias("values")) for name, v in values.items()]).alias("factors"),
    )
    held = tested.select("failed", F.inline("factors")).select("failed", "factor", F.explode("values").alias("value"))
    counts = materialized(
        held.where(F.col("value").isNotNull()).groupBy("factor", "value").agg(
            F.count(F.lit(1)).alias("boards"), F.count(F.when(F.col("failed"), 1)).alias("failed")
        ),
        fresh_path(units.sparkSession, "scores", "failure_factors"),
    )
    every = counts.where(F.col("factor") == ALL_BOARDS).first()
    usual = every["failed"] / every["boards"] if every and every["failed"] else None
    rated = counts.where(F.col("factor") != ALL_BOARDS).withColumn("fail_rate", F.col("failed") / F.col("boards"))
    return rated.withColumn("lift", F.col("fail_rate") / F.lit(usual).cast("double"))
