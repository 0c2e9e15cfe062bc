"""Tests comparing the approximate feed reports with exact counts."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime

import pytest

from leadmill.plans import reports
from tests.awkward import corrupt_tables
from tests.brute_force import found
from tests.support import write_input_folder, collect_sorted, read_tables


@pytest.fixture(scope="module")
def feeds(data_dir, tmp_path_factory):
    tables = corrupt_tables(read_tables(str(data_dir / "sf0.01")), seed=2)
    folder = write_input_folder(tmp_path_factory.mktemp("feeds"), **tables)
    return folder, {"jobs": tables["job_postings"], "posts": tables["profile_posts"]}


def key_of(row):
    if "target_url" in row:
        return (found("/in/([^/?#]+)", row["target_url"], 1) or "").lower()
    slug = re.sub(
        "[^a-z0-9]",
        "",
        (found("/company/([^/?#]+)", row["company_url"], 1) or "").lower(),
    )
    return re.sub("(inc|llc|ltd|limited|co|corp|company|group|hq|the)+$", "", slug)


def item_of(row):
    return next(
        (
            row[name]
            for name in ("url", "post_url", "share_url")
            if (row.get(name) or "").strip()
        ),
        "",
    )


def test_approx_feed_reach_is_within_five_percent(spark, feeds):
    folder, rows_by_feed = feeds
    rows_by_period = defaultdict(list)
    for feed, rows in rows_by_feed.items():
        for row in rows:
            rows_by_period[feed, "all"].append(row)
            rows_by_period[feed, f"{row['landed_at']:%Y-%m}"].append(row)
    estimates = reports.approx_feed_reach(spark, folder).collect()
    assert sorted((row.feed, row.period) for row in estimates) == sorted(rows_by_period)
    for feed, period, row_count, key_count, item_count in estimates:
        rows = rows_by_period[feed, period]
        assert row_count == len(rows)
        assert key_count == pytest.approx(
            len(set(map(key_of, rows)) - {""}), rel=0.05, abs=2
        )
        assert item_count == pytest.approx(
            len(set(map(item_of, rows)) - {""}), rel=0.05, abs=2
        )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, feeds):
    folder, rows_by_feed = feeds
    delays_by_month = defaultdict(list)
    for feed, rows in rows_by_feed.items():
        for row in {row["ord"]: row for row in rows}.values():
            try:
                posted_date = date.fromisoformat(
                    found(r"^\d{4}-\d\d-\d\d", row["posted_date"]) or ""
                )
            except ValueError:
                continue
            delays_by_month[feed, f"{row['landed_at']:%Y-%m}"].append(
                (row["landed_at"].date() - posted_date).days
            )
    estimates = reports.approx_feed_delay(spark, folder).collect()
    assert sorted((row.feed, row.month) for row in estimates) == sorted(delays_by_month)
    for feed, month, item_count, *quantiles in estimates:
        delays = delays_by_month[feed, month]
        assert item_count == len(delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in delays
            assert (
                sum(delay <= value for delay in delays) / item_count
                >= probability - 0.005
            )
            assert (
                sum(delay < value for delay in delays) / item_count
                <= probability + 0.005
            )


def test_feed_reports_handle_duplicates_invalid_values_and_future_dates(
    spark, tmp_path
):
    future = {
        "ord": 1,
        "company_url": "/company/Acme-Inc",
        "url": "a",
        "posted_date": "2026-09-04",
    }
    postings = [
        future,
        future,
        future,
        {"company_url": "/company/acme", "url": " ", "posted_date": "2026-08-01T10:00"},
    ]
    postings += [{"posted_date": "2026-08-31"}, {"posted_date": "yesterday"}]
    folder = write_input_folder(
        tmp_path,
        job_postings=[row | {"landed_at": datetime(2026, 9, 1)} for row in postings],
    )
    assert collect_sorted(
        reports.approx_feed_reach(spark, folder), "period", "* EXCEPT (period)"
    ) == [
        ("2026-09", "jobs", 6, 1, 1),
        ("all", "jobs", 6, 1, 1),
    ]
    assert collect_sorted(reports.approx_feed_delay(spark, folder), "*") == [
        ("jobs", "2026-09", 3, 1, 31, 31)
    ]
