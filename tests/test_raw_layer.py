"""Raw-table checks against the same counts in SQL, and their limits on built rows."""

from __future__ import annotations

import os

import pytest

from millrace.jobs import raw_layer
from millrace.operators.quality import check_raw_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    report = raw_layer.raw_layer_check_report(spark, source)
    assert report.count() == 16
    assert_same_rows(report, raw_layer.RAW_LAYER_CHECK_REPORT_SQL, source)


def test_warning_and_error_limits_differ(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 2), ("b", 1)], "k string, n int")
    got = {r.check_name: tuple(r)[3:] for r in check_raw_table(rows, "t", ["k,n"], warn_above=0, error_above=1).collect()}
    assert got == {"not_null": (2, True, True), "unique": (1, True, False)}
