"""The command line runs the jobs end to end on the smallest tables."""

from __future__ import annotations

import os
import tempfile

from conftest import tables_dir
from surveyqa.__main__ import main


def test_plan_deployment_and_compare_from_the_command_line(spark):
    d = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="surveyqa-cli-")
    main(["plan-deployment", f"{d}/village_frame.parquet", f"{out}/plan", "--start-date", "2026-03-02"])
    main(["compare-revisits", f"{d}/submissions.parquet", f"{d}/revisits.parquet", f"{out}/compare"])
    assert {"assignments", "daily_schedule", "revisit_plan", "summary"} <= set(os.listdir(f"{out}/plan"))
    verdict = spark.read.parquet(f"{out}/compare/verdict").first()
    assert verdict.comparisons == 5 * spark.read.parquet(f"{out}/compare/by_variable").first().pairs
