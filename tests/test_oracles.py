"""Spark jobs against the DuckDB SQL that states their results, on the sf0.01 tables."""

import pytest

from spamlane.plans import email_jobs, report_jobs, text_jobs
from tests.compare import assert_same


@pytest.mark.parametrize("module,name", [(report_jobs, "metric_log_scan"), (email_jobs, "batch_class_counts"), (text_jobs, "document_vectors")])
def test_job_matches_sql_on_odd_rows(spark, odd, module, name):
    assert_same(getattr(module, name)(spark, odd), getattr(module, name.upper() + "_SQL"), odd)
