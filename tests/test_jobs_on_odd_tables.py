"""Every job over the odd tables (nulls, repeated rows, repeated and conflicting keys)."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tillroll import jobs
from tillroll.__main__ import job_names

# Jobs whose rules refuse staged rows that share a key but differ, as the odd tables have.
REFUSE_CONFLICTS = {"merge_products", "fact_append_idempotent"}


@pytest.mark.parametrize("name", job_names())
def test_job_runs_or_refuses_conflicts(spark, name):
    def run():
        getattr(jobs, name)(spark, data_dir("odd")).write.format("noop").mode("overwrite").save()

    if name in REFUSE_CONFLICTS:
        with pytest.raises(Exception, match="different rows share the key"):
            run()
    else:
        run()
