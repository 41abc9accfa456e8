"""Test the point-in-time URL list join against per-capture change log replay. All sites are fake."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime

from tests.llm.corpus import table
from wardlens.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"
CHANGES_SCHEMA = (
    "pattern string, action string, category string, effective_at timestamp"
)


def make_timestamp(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=UTC)


def test_classification_matches_change_log_replay(spark, uncoalesced):
    rng = random.Random(9)
    hosts = ["a.test", "a.test", "www.a.test", "x.www.a.test", "aa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    changes = [
        (
            rng.choice(hosts[:-1]),
            rng.choice(paths),
            rng.choice(ACTIONS),
            rng.randint(2, 20),
        )
        for _ in range(80)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randint(1, 22)) for _ in range(900)
    ]

    def replay_log(host: str, path: str, day: int) -> tuple:
        log = sorted(changes, key=lambda change: (change[3], ACTIONS.index(change[2])))
        state = {
            (h, p): action
            for h, p, action, effective_day in log
            if effective_day <= day
        }
        matches = [
            (len(h), len(p), h + p, action == "block")
            for (h, p), action in state.items()
            if action != "remove"
            if f".{host}".endswith(f".{h}") and f"{path}/".startswith(f"{p}/")
        ]
        return max(matches)[2:] if matches else (None, False)

    capture_rows = [
        (n, f"http://{h}{p}", make_timestamp(day))
        for n, (h, p, day) in enumerate(captures)
    ]
    change_rows = [
        (h + p, action, "spam", make_timestamp(day)) for h, p, action, day in changes
    ]
    classified = classify_captures(
        table(spark, capture_rows, CAPTURES_SCHEMA),
        table(spark, change_rows, CHANGES_SCHEMA),
    )
    rows = classified.orderBy("page_id").collect()
    assert [(row.entry, row.blocked) for row in rows] == [
        replay_log(*capture) for capture in captures
    ]
    for row in filter(lambda row: row.entry, rows):
        assert row.valid_from <= row.fetched_at < (row.valid_to or datetime.max)


def test_each_change_closes_previous_validity_interval(spark):
    changes = [
        ("A.test/", "block", "spam", make_timestamp(1)),
        ("a.test", "remove", None, make_timestamp(3)),
        ("a.test", "remove", None, make_timestamp(3)),
        ("https://a.test", "allow", "fine", make_timestamp(5)),
        ("a.test", "block", "malware", make_timestamp(5)),
        ("a.test", "ponder", "spam", make_timestamp(7)),
        ("a.test", None, None, make_timestamp(7)),
        ("a.test", "block", "spam", None),
        (None, "block", "spam", make_timestamp(1)),
    ]
    intervals = (
        build_validity_intervals(table(spark, changes, CHANGES_SCHEMA))
        .orderBy("version")
        .toArrow()
    )
    assert [tuple(row.values()) for row in intervals.to_pylist()] == [
        ("a.test", 1, "block", "spam", make_timestamp(1), make_timestamp(3)),
        ("a.test", 2, "remove", None, make_timestamp(3), make_timestamp(5)),
        ("a.test", 3, "block", "malware", make_timestamp(5), None),
    ]


def test_handles_edge_case_urls_nulls_and_duplicates(spark):
    blocked = [
        "HTTPS://user:word@WWW.A.test.:8080//ads//x?y#z",
        " a.test/ads",
        "http://a.test\\ads",
        "http://a.test/ads" + "/deep" * 20_000,
        "http://192.0.2.7/",
        "http://[2001:db8::1]:80/",
    ]
    allowed = [
        "http://a.test/ADS",
        "http://a.test@b.test/ads",
        "http://b.test/?u=a.test/ads",
    ]
    allowed += ["http://192.0.2.8", "", None, "://"]
    rows = [(None, url, make_timestamp(2)) for url in [*blocked, *allowed, blocked[0]]]
    rows.append((1, blocked[1], None))
    blocklist = ["a.test/ads", "192.0.2.7", "2.8", "[2001:DB8::1]"]
    changes = table(
        spark,
        [(pattern, "block", None, make_timestamp(2)) for pattern in blocklist],
        CHANGES_SCHEMA,
    )
    captures = table(spark, rows, CAPTURES_SCHEMA)
    classified = classify_captures(captures, changes).collect()
    assert len(classified) == len(rows)
    assert Counter(row.url for row in classified if row.blocked) == Counter(
        [*blocked, blocked[0]]
    )
    assert classify_captures(captures, changes.limit(0)).where(
        "NOT blocked"
    ).count() == len(rows)
    assert classify_captures(captures.limit(0), changes).count() == 0


def test_urls_are_normalized_before_matching(spark):
    blocklist = [
        "a.test/ads",
        "v.test/watch?v=bad",
        "v.test/find?x=1&y=2",
        "bücher.test",
    ]
    blocklist += ["xn--caf-dma.test/menü", "c.test/a%2fb"]
    expected = {
        "http://a.test/%61ds/x": True,
        "http://a.test/y/../ads/x": True,
        "http://%41.test/../y/%2E%2e/./ads": True,
        "http://a.test/ads//../x": True,
        "http://a.test/ads/../ok": False,
        "http://a.test/%2561ds/%/%ff%zz": False,
        "http://v.test/watch?t=9&v=b%61d#top": True,
        "http://v.test/watch?v=good": False,
        "http://v.test/watch": False,
        "http://v.test/watch/more?v=bad": False,
        "http://v.test/find?y=2&x=1": True,
        "http://v.test/find?x=1": False,
        "http://www.xn--bcher-kva.test/": True,
        "http://BÜCHER。test": True,
        "http://café.test/men%c3%bc/1": True,
        "http://" + "é" * 300 + ".test": False,
        "http://c.test/a%2Fb": True,
        "http://c.test/a/b": False,
    }
    changes = table(
        spark,
        [(pattern, "block", None, make_timestamp(1)) for pattern in blocklist],
        CHANGES_SCHEMA,
    )
    classified = classify_captures(
        table(
            spark, [(1, url, make_timestamp(2)) for url in expected], CAPTURES_SCHEMA
        ),
        changes,
    )
    assert dict(classified.select("url", "blocked").collect()) == expected
