"""The full run's tables against the reports computed one by one."""

from __future__ import annotations

import math

from cartlens.plans import jobs

FACTS = {"basket_facts", "product_facts"}


def _rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.select(sorted(df.columns)).collect()), key=repr)


def _same(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def test_full_run_writes_what_each_report_returns(spark, small_folder):
    written = {row.report: row for row in jobs.full_report_run(spark, small_folder).collect()}
    assert len(written) == 22
    for name, row in written.items():
        stored = _rows(spark.read.parquet(row.path))
        assert len(stored) == row.row_count
        if name not in FACTS:
            expected = _rows(getattr(jobs, name)(spark, small_folder))
            assert len(stored) == len(expected), name
            assert all(_same(a, b) for x, y in zip(stored, expected) for a, b in zip(x, y)), name
