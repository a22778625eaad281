"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tests.support.folders import DataFolder
from tillcast.llm import lookups, near_dedup


@pytest.fixture(scope="session")
def corpus() -> DataFolder:
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["broadcast", "shuffled"])
def any_lookup_size(request, monkeypatch) -> None:
    """Run a test with default limits, then as if every lookup table were too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "MOST_BROADCAST_BYTES", -1)
        monkeypatch.setattr(near_dedup, "HOT_KEY_ROWS", 0)
