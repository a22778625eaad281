"""Tests for filtering with row-position bitmaps, as used by load jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support.compare import assert_same_rows
from tests.support.rows import counts, create_feed_df
from tests.test_scale import LARGE_SCALE_CONF, get_executed_plan
from tillcast.operators import marks
from tillcast.session import overridden
from tillcast.sources.scratch import stage


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_row_bitmaps_select_exactly_the_flagged_rows(
    spark, monkeypatch, fits_broadcast
):
    if not fits_broadcast:
        monkeypatch.setattr(marks, "MOST_BROADCAST_BLOCKS", 1)
    df = stage(marks.with_positions(spark.range(5000, numPartitions=3)), "rows").rows
    bitmaps = marks.RowBitmaps.of(
        df.filter("id < 4000"), third=expr("nullif(id, 3) % 3 = 0")
    )
    with overridden(spark, LARGE_SCALE_CONF):
        selected_df = bitmaps.select(df, "third")
        assert ("Broadcast" in get_executed_plan(selected_df)) == fits_broadcast
        assert_same_rows(selected_df, df.filter("id < 4000 AND id % 3 = 0 AND id != 3"))
    assert bitmaps.count("third") == 1333
