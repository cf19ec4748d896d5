from __future__ import annotations

import pytest


def test_results_of_two_folders_stay_readable(spark, data_root):
    from ledgerline.plans import retail
    from ledgerline.session import latest_version

    small, other = (retail.sale_documents(spark, str(data_root / name)) for name in ("sf0.001", "odd"))
    assert 0 < small.count() < other.count()
    newest = latest_version(spark, "collections", "sale_documents")
    assert spark.read.parquet(newest).count() == other.count()
    assert latest_version(spark, "collections", "no_such") is None
