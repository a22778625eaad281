"""Test URL verdicts against a per-capture replay of list history. Hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from tests.llm.support import (
    assert_efficient_jvm_plan,
    create_df_from_tuples,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    join_candidate_intervals,
    build_validity_intervals,
)


def day(number: int | None) -> datetime | None:
    return None if number is None else datetime(2024, 1, 1) + timedelta(number)


def create_list_entries_df(spark, rows: list[tuple]):
    schema = "list_name string, pattern string, action string, effective_at timestamp, "
    timestamped_rows = [(*row[:3], *map(day, row[3:])) for row in rows]
    return create_df_from_tuples(
        spark, schema + "expires_at timestamp", timestamped_rows
    )


def create_captures_df(spark, rows: list[tuple]):
    timestamped_rows = [
        (page_id, url, day(day_offset)) for page_id, url, day_offset in rows
    ]
    return create_df_from_tuples(
        spark, "page_id long, url string, fetched_at timestamp", timestamped_rows
    )


def compute_expected_verdict(url: str, fetched_at: object, entries: list[tuple]) -> str:
    """Return the verdict from (list, normalized pattern, action, effective, expires) entries."""
    parsed_url, latest_versions = urlsplit(url), {}
    for list_name, pattern, action, start, end in entries:
        domain, slash, path = pattern.partition("/")
        domain_matches = f".{parsed_url.hostname}".endswith(f".{domain}")
        if (
            domain_matches
            and f"{parsed_url.path}/".startswith(f"{slash}{path}/")
            and start <= fetched_at
        ):
            version = (
                start,
                ACTIONS.index(action),
                end is None,
                end or 0,
                action,
                domain,
                path,
            )
            latest_versions[list_name, pattern] = max(
                version, latest_versions.get((list_name, pattern), version)
            )
    active_rules = [
        (len(domain), len(path), action == "allow")
        for _, _, is_open_ended, end, action, domain, path in latest_versions.values()
        if action != "remove" and (is_open_ended or fetched_at < end)
    ]
    if not active_rules:
        return "unlisted"
    return "allowed" if max(active_rules)[2] else "blocked"


def test_verdicts_match_reference_on_random_lists(spark, any_lookup_size):
    rng = random.Random(4)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test", "c.test"]
    paths = ["", "", "/en", "/en/1", "/english"]
    entries = [
        (rng.choice("xy"), rng.choice(hosts[:-1]) + rng.choice(paths))
        + (rng.choice(ACTIONS), rng.randrange(20), rng.choice([None, None, 5, 15]))
        for _ in range(150)
    ]
    captures = [
        (
            n,
            f"https://{rng.choice(hosts)}{rng.choice(paths)}?q=/en",
            rng.randrange(-1, 22),
        )
        for n in range(1500)
    ]
    verdicts_df = classify_captures(
        create_captures_df(spark, captures), create_list_entries_df(spark, entries)
    )

    expected = {
        page_id: compute_expected_verdict(url, fetched_at, entries)
        for page_id, url, fetched_at in captures
    }
    assert dict(verdicts_df.select("page_id", "verdict").collect()) == expected
    assert len(set(expected.values())) == 3
    assert_efficient_jvm_plan(verdicts_df)


def test_join_fanout_is_bounded_for_long_rule_history(spark):
    entries_df = create_list_entries_df(
        spark, [("x", "a.test", "block", 2 * n, 2 * n + 1) for n in range(2000)]
    )
    captures_df = create_captures_df(
        spark, [(n, "https://a.test", n) for n in range(4000)]
    )
    fanout_df = (
        join_candidate_intervals(captures_df, entries_df).groupBy("page_id").count()
    )

    assert max(row["count"] for row in fanout_df.collect()) <= 17
    blocked_df = classify_captures(captures_df, entries_df).filter(
        "verdict = 'blocked'"
    )
    assert sorted(row.page_id for row in blocked_df.collect()) == list(
        range(0, 4000, 2)
    )


def test_intervals_of_any_length_include_start_and_exclude_end(spark):
    one_second = 1 / 86_400
    intervals = [
        (start, start + one_second * 3**power)
        for start in (-30_000, 0)
        for power in range(23)
    ]
    intervals += [(-30_000, None), (0, None)]
    entries = [
        ("x", f"h{n}.test", "block", *interval) for n, interval in enumerate(intervals)
    ]
    captures, expected = [], []
    for n, (start, end) in enumerate(intervals):
        before_end = (end or 500_000) - one_second / 2
        fetch_times = [
            start - one_second / 2,
            start,
            (start + before_end) / 2,
            before_end,
            end or before_end,
        ]
        captures += [
            (5 * n + index, f"h{n}.test", fetched_at)
            for index, fetched_at in enumerate(fetch_times)
        ]
        expected += [False, True, True, True, end is None]
    verdicts_df = classify_captures(
        create_captures_df(spark, captures), create_list_entries_df(spark, entries)
    ).orderBy("page_id")
    assert [row.verdict == "blocked" for row in verdicts_df.collect()] == expected


def test_drop_blocked_preserves_other_rows_and_all_columns(spark, any_lookup_size):
    entries_df = create_list_entries_df(spark, [("x", "bad.test", "block", 1, 3)])
    unblocked_rows = [
        (1, "bad.test", 0),
        (2, "bad.test", None),
        (None, None, 2),
        *[(3, "good.test", 2)] * 2,
    ]
    captures_df = create_captures_df(
        spark, [*unblocked_rows, (None, "bad.test", 1), *[(3, "www.bad.test/a", 2)] * 2]
    )
    filtered_df = drop_blocked(with_conflicting_columns(captures_df), entries_df)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        with_conflicting_columns(create_captures_df(spark, unblocked_rows))
    )


def test_merges_repeated_entries_into_one_interval(spark):
    rows = [("x", "*.A.test/", "block", number, None) for number in range(30)]
    rows += [("x", "a.test", "remove", 30, None), ("x", "a.test", "block", 40, 45)]
    rows += [("x", None, "block", 1, None), ("x", "b.test", None, 1, None)]
    rows += [("x", "b.test", "block", None, None), ("x", "", "block", 1, None)]
    intervals_df = build_validity_intervals(
        with_conflicting_columns(create_list_entries_df(spark, rows))
    )
    expected = [("a.test", day(0), day(30)), ("a.test", day(40), day(45))]
    assert (
        to_sorted_tuples(intervals_df.select("rule", "valid_from", "valid_to"))
        == expected
    )


def test_classifies_edge_case_urls(spark):
    cases = {
        " HTTP://visitor@WWW.Bad.Test.:8080 ": "blocked",
        "bad.test": "blocked",
        "https://" + "sub." * 20_000 + "bad.test" + "/deep" * 20_000: "blocked",
        "https://bad.test\\@good.test/": "blocked",
        "https://bad.test@good.test/bad.test": "unlisted",
        "https://notbad.test/": "unlisted",
        "http://[2001:DB8::1]:80/": "blocked",
        "http://192.0.2.1/": "unlisted",
        "https:///nowhere": "invalid",
        "not a url": "invalid",
        "": "invalid",
        None: "invalid",
    }
    entries = [
        (None, host, "block", 0, None) for host in ("bad.test", "[2001:db8::1]", "2.1")
    ]
    captures = [(None, url, 1) for url in cases] * 2 + [(5, "bad.test", None)]
    verdicts_df = classify_captures(
        with_conflicting_columns(create_captures_df(spark, captures)),
        create_list_entries_df(spark, entries),
    )
    assert to_sorted_tuples(verdicts_df["url", "verdict"]) == to_sorted_tuples(
        [*cases.items(), ("bad.test", "invalid")]
    )


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    captures_df = create_captures_df(spark, [(1, "https://a.test", 1)])
    assert (
        classify_captures(captures_df, create_list_entries_df(spark, []))
        .first()
        .verdict
        == "unlisted"
    )
    assert classify_captures(
        create_captures_df(spark, []), create_list_entries_df(spark, [])
    ).isEmpty()
