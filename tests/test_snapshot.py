"""Reports over prepared tables equal the same reports over the raw tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from oracle import assert_same_rows, rows_of_spark
from staffwise.model import PRIMARY_KEYS
from staffwise.operators import quality
from staffwise.plans import refresh
from staffwise.plans.refresh import KPI_REPORTS
from staffwise.sources.tables import Tables, prepared

ALL = {**KPI_REPORTS, **quality.CHECKS}


@pytest.fixture(scope="module")
def pair(spark, root):
    raw = Tables.read(spark, f"{root}/odd")
    return raw, prepared(raw, tempfile.mkdtemp(prefix="snapshot-test-") + "/snap")


def test_snapshot_has_one_row_per_id(pair):
    _, snap = pair
    for name, df in snap.items():
        assert df.count() == df.select(PRIMARY_KEYS[name]).distinct().count(), name


@pytest.mark.parametrize("name", sorted(ALL))
def test_report_on_snapshot_equals_raw(pair, name):
    raw, snap = pair
    assert_same_rows(rows_of_spark(ALL[name](snap)), rows_of_spark(ALL[name](raw)))


@pytest.mark.parametrize("job", [refresh.refresh_kpi_reports, refresh.quality_check_summary])
def test_each_raw_table_is_read_once_per_run(spark, root, job, monkeypatch):
    files: list[list[str]] = []
    writer = DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        files.append(self._df.inputFiles())
        return writer(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    job(spark, f"{root}/odd", output=tempfile.mkdtemp(prefix="once-test-"))
    read = [f for each in files for f in each if "/odd/" in f]
    assert sorted(f.rsplit("/", 1)[1] for f in read) == sorted(f"{name}.parquet" for name in PRIMARY_KEYS)
