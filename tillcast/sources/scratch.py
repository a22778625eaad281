"""Intermediate results, staged in the cluster's shared directory to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from abc import abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillcast.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing has used yet, inside the folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave that setting out.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        scratch_dir = _local_scratch_folder()
    return filesystem.join(scratch_dir, f"{label}-{uuid.uuid4().hex}")


@cache
def _local_scratch_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


class ScratchResource(AbstractContextManager):
    """A resource backed by scratch storage, released on exit when used as a context manager."""

    @abstractmethod
    def discard(self) -> None:
        """Free the scratch space."""

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


@dataclass(frozen=True)
class StagedResult(ScratchResource):
    """A DataFrame materialized by `stage`, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the staging directory."""
        fs, hadoop_path = filesystem.resolve_path(self.rows.sparkSession, self.path)
        fs.delete(hadoop_path, True)


# Controls a staged result's lifetime, e.g. `ExitStack.enter_context` deletes it on stack exit.
RegisterCleanup = Callable[[StagedResult], StagedResult]


def keep(staged: StagedResult) -> StagedResult:
    """No-op `RegisterCleanup` for staged data that a lazy DataFrame still depends on."""
    return staged


def stage(
    df: DataFrame, label: str, *, codec: str | None = None, **metrics: Column
) -> StagedResult:
    """Materialize the DataFrame in a new scratch directory and read it back.

    The named aggregates in `metrics` are collected during the write, without an extra pass.
    `codec` overrides the session's Parquet compression codec.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        )
    df.write.parquet(path, compression=codec)
    observed_metrics = observation.get if metrics else {}
    return StagedResult(
        spark.read.schema(df.schema).parquet(path), observed_metrics, path
    )
