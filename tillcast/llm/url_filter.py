"""Classify web captures against block and allow lists as of each capture's fetch time.

A list entry has a `list_name`, a `pattern`, an `action` ('block', 'allow' or 'remove'), an
`effective_at` timestamp and a nullable `expires_at`. A pattern is a domain, which also matches its
subdomains, with an optional path, which matches everything below it. Schemes, user names, ports,
queries and fragments are ignored, and hosts are case-insensitive.

A bucketed range join avoids joining a capture to a rule's full history. Time is divided into
buckets (*cells*) of several widths, each 16 times the previous one. An interval is indexed under
one or two cells of the smallest width that is at least its length. A capture probes the cell of
each width that contains its fetch time. A list's intervals for one rule do not overlap, so a probe
matches at most 17 of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_subtract,
    unix_micros,
    when,
)

from tillcast.functions.columns import with_pushdown_barrier
from tillcast.llm.expressions import let
from tillcast.llm.lookups import LookupTable, materialize_lookup

# In ascending priority, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/\\?#:\[\]]++)(?::[0-9]*+)?+(?=[/\\?#]|\s*+$)([^?#]*+)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"

# A cell is 2 ** bits microseconds wide. Two of the widest cells cover the full timestamp range.
_BITS_PER_WIDTH, _MOST_BITS = 4, 63


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into validity intervals.

    Returns `list_name`, `rule` (the normalized pattern), `action`, `valid_from` and `valid_to`
    (exclusive; null if open-ended). `labels` and `segments` count the rule's host and path parts.

    An entry is valid until it expires or is superseded by another for the same list and rule.
    Consecutive duplicates are merged, so daily snapshots of a list cost no more than its changes.
    Entries without a parseable pattern, a known action or an effective time are ignored.
    """
    parts = col("parts")
    entry_state = struct(
        array_position(lit(list(ACTIONS)), col("action")).alias("priority"),
        col("expires_at").isNull().alias("is_lasting"),
        "expires_at",
        "action",
    )
    deduplicated_entries = (
        entries.select(
            "list_name",
            "action",
            col("effective_at").cast("timestamp").alias("valid_from"),
            col("expires_at").cast("timestamp"),
            with_pushdown_barrier(_parse_url(col("pattern"))).alias("parts"),
        )
        .filter((size(parts.labels) > 0) & col("action").isin(*ACTIONS))
        .dropna(subset="valid_from")
        .groupBy(
            "list_name",
            _format_rule(parts.labels, parts.segments).alias("rule"),
            size(parts.labels).alias("labels"),
            size(parts.segments).alias("segments"),
            "valid_from",
        )
        .agg(F.max(entry_state).alias("statement"))
    )
    history_window = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    valid_to = least(lead("valid_from").over(history_window), "statement.expires_at")
    return (
        deduplicated_entries.withColumn(
            "previous", lag("statement").over(history_window)
        )
        .filter(~col("statement").eqNullSafe(col("previous")))
        .withColumns({"valid_to": valid_to, "action": col("statement.action")})
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
        .select(
            "list_name",
            "rule",
            "action",
            "valid_from",
            "valid_to",
            "labels",
            "segments",
        )
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one verdict per distinct `page_id`, `url` and `fetched_at`, ignoring other columns.

    The `verdict` is 'blocked' or 'allowed', with the deciding `list_name`, `rule` and
    `listed_since`; 'unlisted' if no entry was active; or 'invalid' if the URL has no `host` or the
    fetch time is null. Active entries take precedence by longest domain, then longest path, then
    'allow' over 'block', then latest start time, then last list name in sort order.

    Each capture is looked up by its domain suffixes and path prefixes, up to the maximum rule
    depth. The join does not partition captures by host, so a hot host causes no skew.
    """
    fetched_at = _fetch_time()
    is_allow = (col("action") == "allow").alias("allows")
    precedence = struct(
        "labels", "segments", is_allow, "valid_from", "list_name", "rule"
    )
    verdict = (
        when(col("host").isNull() | fetched_at.isNull(), "invalid")
        .when(col("winner").isNull(), "unlisted")
        .when(col("winner.allows"), "allowed")
        .otherwise("blocked")
    )
    return (
        join_candidate_intervals(captures, entries)
        .filter("is_first OR in_force")
        .groupBy("page_id", "url", "fetched_at", "host")
        .agg(F.max(when(col("in_force"), precedence)).alias("winner"))
        .select("*", verdict.alias("verdict"), "winner.list_name", "winner.rule")
        .withColumn("listed_since", col("winner.valid_from"))
        .drop("winner")
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that `classify_captures` marks as blocked, preserving all columns.

    Invalid captures are kept, and rows are not deduplicated.
    """
    join_key = struct("url", "fetched_at").alias("key")
    blocked_keys = (
        classify_captures(captures, entries)
        .filter("verdict = 'blocked'")
        .select(join_key)
        .distinct()
    )
    keyed_df = captures.select(struct("*").alias("row"), join_key)
    return (
        materialize_lookup(blocked_keys, "blocked-captures")
        .attach(keyed_df, "key", "left_anti")
        .select("row.*")
    )


def join_candidate_intervals(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Left-join captures to the intervals from `build_validity_intervals` that share a cell.

    `in_force` flags intervals active at fetch time. Every capture has a row flagged `is_first`,
    even if it has no candidate intervals.
    """
    interval_index = _build_interval_index(build_validity_intervals(entries))
    max_depths = (
        interval_index.metrics["labels"] or 1,
        interval_index.metrics["segments"] or 0,
    )
    widths = lit(sorted(interval_index.metrics["widths"]) or [_MOST_BITS])
    parts, fetched_at = col("parts"), _fetch_time()
    has_host = size(parts.labels) > 0
    rules = when(has_host, _candidate_rules(parts, *max_depths))
    probes = (
        captures.select("page_id", "url", "fetched_at")
        .withColumn("parts", with_pushdown_barrier(_parse_url(col("url"))))
        .withColumn("host", when(has_host, array_join(parts.labels, ".")))
        .select("*", posexplode_outer(rules).alias("rule_no", "rule"))
        .select("*", posexplode(widths).alias("width_no", "bits"))
        .withColumn("is_first", coalesce("rule_no", lit(0)) + col("width_no") == 0)
        .withColumn("cell", _cell_key(unix_micros(fetched_at)))
        .select("page_id", "url", "fetched_at", "host", "is_first", "cell")
    )
    has_ended = coalesce(fetched_at >= col("valid_to"), lit(False))
    is_active = coalesce(fetched_at >= col("valid_from"), lit(False)) & ~has_ended
    return (
        interval_index.attach(probes, "cell", "left")
        .withColumn("in_force", is_active)
        .drop("cell")
    )


def _build_interval_index(intervals: DataFrame) -> LookupTable:
    """Build a lookup table with one row per interval and `cell` it is indexed under."""
    start_micros = unix_micros("valid_from")
    end_micros = coalesce(unix_micros("valid_to") - 1, lit(2**_MOST_BITS - 1))
    required_bits = length(F.bin(try_subtract(end_micros, start_micros)))
    bits = least(
        ceil(required_bits / _BITS_PER_WIDTH) * _BITS_PER_WIDTH, lit(_MOST_BITS)
    )
    indexed_df = intervals.withColumn("bits", bits.cast("int")).withColumn(
        "cell",
        explode(array_distinct(array(_cell_key(start_micros), _cell_key(end_micros)))),
    )
    return materialize_lookup(
        indexed_df.drop("bits"),
        "url-intervals",
        labels=F.max("labels"),
        segments=F.max("segments"),
        widths=collect_set("cell.bits"),
    )


def _cell_key(microseconds: Column) -> Column:
    cell_number = call_function("shiftright", microseconds, col("bits"))
    return struct("rule", "bits", cell_number.alias("number"))


def _fetch_time() -> Column:
    return col("fetched_at").cast("timestamp")


def _parse_url(url: Column) -> Column:
    """Parse a URL into host `labels` and path `segments`. An IP address is a single label."""

    def split_host(host: Column) -> Column:
        return when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
            split(host, r"\.")
        )

    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))
    path = trim(regexp_extract(url, _URL_PATTERN, 2))
    return struct(
        array_remove(let(host, split_host), "").alias("labels"),
        array_remove(split(path, r"[/\\]"), "").alias("segments"),
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_rules(parts: Column, max_labels: int, max_segments: int) -> Column:
    label_counts = sequence(lit(1), least(size(parts.labels), lit(max_labels)))
    segment_counts = sequence(lit(0), least(size(parts.segments), lit(max_segments)))

    def build_domain_rules(num_labels: Column) -> Column:
        domain = F.slice(parts.labels, -num_labels, num_labels)
        return transform(
            segment_counts,
            lambda n: _format_rule(domain, F.slice(parts.segments, 1, n)),
        )

    return flatten(transform(label_counts, build_domain_rules))
