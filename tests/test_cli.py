"""The command-line entry point."""

from __future__ import annotations

import uuid

from tests.conftest import data_dir
from vendora.__main__ import available_jobs, main
from vendora.plans.warehouse import shared_root


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("full_medallion_run", "top_products_month", "load_new_files", "landing_to_bronze"):
        assert name in jobs
    assert "run_arrival_load" not in jobs


def test_runs_a_job_to_parquet(spark):
    out = f"{shared_root(spark)}/tests/{uuid.uuid4().hex[:8]}/top"
    main(["top_products_month", data_dir("sf0.001"), "--as-of", "2024-06-01", "--output", out])
    assert spark.read.parquet(out).count() == 10
