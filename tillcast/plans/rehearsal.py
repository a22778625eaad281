"""Fault injection for verifying that rerunning an interrupted job repairs the store."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Semaphore

from pyspark.sql import DataFrame

from tillcast.sources.store import Store, Table


class _SimulatedFailure(Exception):
    """Raised to abort the job under test."""


@contextmanager
def stopped_after_one_write(store: Store) -> Iterator[Store]:
    """Reopen the store to allow only one append. A second silently aborts the `with` block."""
    append_permit = Semaphore(1)

    class FailingTable(Table):
        def append(self, df: DataFrame, progress: int = 0) -> None:
            if not append_permit.acquire(blocking=False):
                raise _SimulatedFailure
            super().append(df, progress)

    class FailingStore(Store):
        def table(self, name: str) -> Table:
            original = super().table(name)
            return FailingTable(
                original.spark, original.path, original.schema, original.seed
            )

    with suppress(_SimulatedFailure):
        yield FailingStore(store.spark, store.root, store.seeds)
