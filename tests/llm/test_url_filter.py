"""Compare point-in-time URL list matching with a per-capture replay of the change log."""

import random
import re
from datetime import datetime, timedelta

from riskframe.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    is_blocked,
    match_captures,
    build_validity_intervals,
)
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import capture_query_plan, with_clashing_columns

LIST_ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURE_SCHEMA = "capture_no long, url string, fetched_at timestamp_ntz"


def timestamp_at_hour(hour):
    return datetime(2024, 3, 8) + timedelta(hours=hour)


def match_entry_as_of(entries, host, path, fetched_at):
    change_log = sorted(entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2])))
    latest_actions = {
        (name, pattern): action
        for name, pattern, action, effective_at in change_log
        if effective_at <= fetched_at
    }
    matches = [
        (domain.count("."), pattern.count("/"), action, name)
        for (name, pattern), action in latest_actions.items()
        for domain in [pattern.partition("/")[0]]
        if action != "remove"
        and f".{host}".endswith(f".{domain}")
        and f"{domain}{path}/".startswith(f"{pattern}/")
    ]
    return max(matches)[2:] if matches else (None, None)


def test_captures_match_entries_effective_at_fetch_time(spark):
    rng = random.Random(10)
    hosts = ["example.com"] * 3 + [
        "a.example.com",
        "b.a.example.com",
        "badexample.com",
        "example.org",
    ]
    paths = ["", "", "/x", "/x/y", "/xy"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            timestamp_at_hour(6 * rng.randrange(40)),
        )
        for _ in range(120)
    ]
    fetch_times = [timestamp_at_hour(3 * rng.randrange(-5, 90)) for _ in range(900)]
    fetches = [
        (rng.choice(hosts), rng.choice([*paths, "/x/y/z"]), fetched_at)
        for fetched_at in fetch_times
    ]
    rows = [
        (capture_no, f"https://{host}{path}?q=/x", fetched_at)
        for capture_no, (host, path, fetched_at) in enumerate(fetches)
    ]
    matched_df = match_captures(
        create_small_df(spark, rows, CAPTURE_SCHEMA),
        create_small_df(spark, entries, LIST_ENTRY_SCHEMA),
    )
    expected = [
        (capture_no, *match_entry_as_of(entries, *fetch))
        for capture_no, fetch in enumerate(fetches)
    ]
    assert_rows_equal(
        matched_df.select("capture_no", "listing.action", "listing.list_name"), expected
    )


def test_validity_intervals_end_at_next_entry_and_block_wins_ties(spark):
    entries = [
        (None, "HTTP://Example.COM./a/", "block", timestamp_at_hour(0)),
        (None, "example.com/a", "remove", timestamp_at_hour(0)),
        (None, "example.com/a", "remove", timestamp_at_hour(5)),
        *[(None, "example.com/a", "allow", timestamp_at_hour(99))] * 2,
        (None, None, "block", timestamp_at_hour(0)),
        (None, "example.org", "ban", timestamp_at_hour(0)),
        (None, "example.org", "block", None),
    ]
    assert_rows_equal(
        build_validity_intervals(create_small_df(spark, entries, LIST_ENTRY_SCHEMA)),
        [
            (
                None,
                "example.com/a",
                "block",
                timestamp_at_hour(0),
                timestamp_at_hour(5),
            ),
            (None, "example.com/a", "allow", timestamp_at_hour(99), None),
        ],
    )


def test_matching_handles_malformed_captures_and_uses_equi_joins(spark, capsys):
    long_url = "//" + "a." * 20_000 + "example.com" + "/b" * 20_000
    blocked_urls = ["HTTP://ann@WWW.Example.com.:8080/#x", "example.com", long_url]
    allowed_urls = [
        None,
        "",
        "::",
        "https://example.com@other.org/",
        "https://other.org/example.com",
    ]
    rows = [(None, url, timestamp_at_hour(1)) for url in blocked_urls * 2] + [
        (1, url, timestamp_at_hour(1)) for url in allowed_urls
    ]
    rows.append((1, "example.com", None))
    captures_df = with_clashing_columns(
        create_small_df(spark, rows, CAPTURE_SCHEMA), "listing", "action"
    )
    entries_df = create_small_df(
        spark, [("p", "example.com", "block", timestamp_at_hour(1))], LIST_ENTRY_SCHEMA
    )
    matched_df = match_captures(captures_df, entries_df)
    assert not re.search(
        "Python|Cartesian|NestedLoop", capture_query_plan(matched_df, capsys)
    )
    assert_rows_equal(
        matched_df.select("url", is_blocked()),
        [(url, capture_no is None) for capture_no, url, _ in rows],
    )
    assert_rows_equal(
        drop_blocked(captures_df, entries_df), captures_df.filter("capture_no = 1")
    )
    assert_rows_equal(drop_blocked(captures_df, entries_df.limit(0)), captures_df)
    assert match_captures(captures_df.limit(0), entries_df).collect() == []
