"""The command-line runner writes a report."""

from __future__ import annotations

import tempfile

from staffwise.__main__ import main


def test_report_command_writes_parquet(spark, root):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/funnel"
    main(["report", "funnel_counts", "--root", f"{root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() > 0
