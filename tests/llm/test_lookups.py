"""Test that lookup joins return the same rows under every size-based join strategy."""

import pytest

from tests.llm.support import get_executed_plan, to_sorted_tuples
from tillcast.llm import lookups
from tillcast.operators import membership
from tillcast.session import overridden


@pytest.mark.parametrize("sent", ["table", "filter", "nothing"])
def test_every_join_strategy_matches_null_safe_join(spark, monkeypatch, sent):
    if sent != "table":
        monkeypatch.setattr(lookups, "MOST_BROADCAST_BYTES", 100)
    if sent == "nothing":
        monkeypatch.setattr(membership, "MOST_BROADCAST_BLOCKS", 1)
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    lookup_df = spark.range(0, 3000, 7).selectExpr(
        "nullif(id, 7) AS key", "-id AS found"
    )
    lookup = lookups.materialize_lookup(lookup_df, "numbers")

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for how in ("inner", "left", "left_semi", "left_anti"):
            joined_df = lookup.attach(df, "key", how)
            assert ("Broadcast" in get_executed_plan(joined_df)) == (sent != "nothing")
            assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (
                sent != "table"
            )
            expected_df = df.join(
                lookup_df, df.key.eqNullSafe(lookup_df.key), how
            ).drop(lookup_df.key)
            assert to_sorted_tuples(joined_df) == to_sorted_tuples(expected_df)
