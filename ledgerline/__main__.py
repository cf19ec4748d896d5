"""Run one job from the command line and store its result.

    python -m ledgerline baskets.grouped_rules /data/export /data/out/rules --format json
    spark-submit --py-files ledgerline.zip ledgerline/__main__.py retail.sale_documents /data/export /data/out/docs

The job is named as ``<module>.<function>`` under ``ledgerline.plans``; it reads
the export folder and its result is written to the output location.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, for example retail.sale_documents")
    parser.add_argument("folder", help="folder holding the export tables (<table>.parquet)")
    parser.add_argument("output", help="where the job's result is written")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, orc, csv)")
    parser.add_argument("--mode", default="overwrite", help="save mode for the output")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"ledgerline.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    job(spark, args.folder).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
