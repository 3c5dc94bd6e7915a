"""Point-in-time matching of captured URLs against block and allow lists, as of each URL's fetch time.

A list is a change log of timestamped entries (`list_name`, `pattern`, `action`, `effective_at`). A pattern is a
host, which also matches its subdomains, with an optional path, which also matches its subpaths. A `block` or
`allow` action applies until the list's next entry for the same pattern; `remove` only ends the previous entry.

Every step is a Spark SQL equi-join or partial aggregation. Both the log and the captures are partitioned
by day to limit skew, so neither a host with a third of all captures nor a pattern with a third of all entries
ends up in one task. Neither side is assumed to be small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    to_date,
    transform,
)

from riskframe.columns import require_columns
from riskframe.llm.expressions import index_range

LISTING = "listing"
# Actions in ascending order of precedence, used to break ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

_URL = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?([^?#\s]*+)"
_RULE_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's `list_name`, `pattern`, `action`, `valid_from` and `valid_to` (exclusive, null if open).

    Patterns are normalized by stripping the scheme, port, query and redundant dots and slashes, and lower-casing
    the host. Entries without a host, a timestamp or a known action are ignored. Null is a valid list name.
    """
    require_columns(entries, [*_RULE_KEYS, "action", "effective_at"], "The list")
    labels, segments = _split_url(col("pattern"))
    normalized = entries.filter(size(labels) > 0).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        array_position(lit(list(ACTIONS)), col("action")).alias("rank"),
        col("effective_at").alias("valid_from"),
    )
    valid_entries = normalized.filter("rank > 0 AND valid_from IS NOT NULL")
    changes = valid_entries.groupBy(*_RULE_KEYS, "valid_from").agg(
        F.max("rank").alias("rank")
    )
    changes = changes.select(
        struct(*_RULE_KEYS).alias("rule"),
        to_date("valid_from").alias("day"),
        "valid_from",
        "rank",
    )

    first_of_day = changes.groupBy("rule", "day").agg(
        F.min("valid_from").alias("first")
    )
    next_day_change = lead("first").over(Window.partitionBy("rule").orderBy("day"))
    same_day_change = lead("valid_from").over(
        Window.partitionBy("rule", "day").orderBy("valid_from")
    )
    day_boundaries = first_of_day.withColumn("next_day", next_day_change)
    with_next_change = changes.withColumn("same_day", same_day_change).join(
        day_boundaries, ["rule", "day"]
    )
    action = element_at(lit(list(ACTIONS)), col("rank").cast("int"))
    return with_next_change.filter(action != "remove").select(
        "rule.*",
        action.alias("action"),
        "valid_from",
        coalesce("same_day", "next_day").alias("valid_to"),
    )


def match_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `listing`, the `build_validity_intervals` row that applies to each capture's `url` as of `fetched_at`.

    Among the active entries, the longest host takes precedence, then the longest path. Ties go to `block`,
    then to the list name that sorts last. `listing` is null when no active entry matches, including when
    the capture has no host or timestamp, or the lists are empty. All input rows are preserved, including
    duplicates, regardless of their other columns.
    """
    require_columns(captures, ["url", "fetched_at"], "The capture table")
    time_type = captures.schema["fetched_at"].dataType
    intervals = build_validity_intervals(
        entries.withColumn("effective_at", col("effective_at").cast(time_type))
    )
    candidates = _generate_candidate_patterns(
        captures.select("url", "fetched_at").dropna().distinct(), entries
    )

    def is_in_interval(time: Column, start: Column, is_before_end: Column) -> Column:
        return (start <= time) & (col("valid_to").isNull() | is_before_end)

    day = col("day")
    fetched_at = col("fetched_at")
    matched_intervals = (
        candidates.select("pattern", "day").distinct().join(intervals, "pattern")
    )
    daily_intervals = matched_intervals.filter(
        is_in_interval(day, to_date("valid_from"), day <= to_date("valid_to"))
    )
    active_matches = candidates.join(daily_intervals, ["pattern", "day"]).filter(
        is_in_interval(fetched_at, col("valid_from"), fetched_at < col("valid_to"))
    )
    precedence = struct(
        "labels", "segments", "action", struct(*intervals.columns).alias("entry")
    )
    best_matches = active_matches.groupBy("url", "fetched_at").agg(
        F.max(precedence)["entry"].alias("entry")
    )

    listing = col(LISTING)
    join_condition = (col("url") == listing["url"]) & (
        fetched_at == listing["fetched_at"]
    )
    joined = captures.drop(LISTING).join(
        best_matches.select(struct("*").alias(LISTING)), join_condition, "left"
    )
    return joined.withColumn(LISTING, listing["entry"])


def is_blocked() -> Column:
    """Return whether a row from `match_captures` was blocked at fetch time."""
    return col(LISTING)["action"].eqNullSafe("block")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out the captures that `match_captures` marks as blocked, leaving all columns unchanged."""
    rows = captures.select("url", "fetched_at", struct("*").alias("row"))
    return match_captures(rows, entries).filter(~is_blocked()).select("row.*")


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (regexp_extract(url, _URL, group) for group in (1, 2))
    return regexp_extract_all(lower(host), lit("[^.]+"), 0), regexp_extract_all(
        path, lit("[^/]+"), 0
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _generate_candidate_patterns(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each capture into all matching patterns, up to the maximum label and segment counts in `entries`."""
    max_labels, max_segments = entries.agg(
        *(F.max(size(part)) for part in _split_url(col("pattern")))
    ).first()
    host, path = col("host"), col("path")
    parsed = captures.withColumns(dict(zip(("host", "path"), _split_url(col("url")))))
    label_counts = transform(
        index_range(least(size(host), lit(max_labels or 0))), lambda count: count + 1
    )
    segment_counts = index_range(least(size(path), lit(max_segments or 0)) + 1)
    exploded = parsed.withColumn("labels", explode(label_counts)).withColumn(
        "segments", explode(segment_counts)
    )
    pattern = _build_pattern(
        F.slice(host, -col("labels"), col("labels")), F.slice(path, 1, col("segments"))
    )
    return exploded.withColumns(
        {"pattern": pattern, "day": to_date("fetched_at")}
    ).drop("host", "path")
