"""The Spark SQL report statements over registered views equal the DataFrame reports."""

from __future__ import annotations

import pytest

from tests.compare import diff_rows
from tests.fixture_tables import raw_tables
from tillroll.operators.conform import conform
from tillroll.plans import pipeline, sql_reports


@pytest.fixture(scope="module")
def bundle(spark):
    t = conform(raw_tables(spark))
    sql_reports.register_views(t, prefix="shop_")
    return t


@pytest.mark.parametrize("name", sorted(sql_reports.REPORT_STATEMENTS))
def test_statement_equals_report(spark, bundle, name):
    statement = sql_reports.run_statement(spark, name, prefix="shop_")
    report = pipeline.report_builders()[name](bundle)
    assert diff_rows(statement.collect(), report.collect()) == []


def test_run_reports_defaults_to_the_standard_eight(bundle):
    assert list(pipeline.run_reports(bundle)) == [name for name, _ in pipeline.STANDARD_REPORTS]
