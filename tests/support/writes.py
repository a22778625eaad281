"""Capture and inspect the physical plans of a job's writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plans of all Parquet writes within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def filter_shuffle_plans(plans: list[str]) -> list[str]:
    return [plan for plan in plans if "Exchange hashpartitioning" in plan]
