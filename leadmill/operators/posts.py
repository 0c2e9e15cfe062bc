"""Compute the post signal, which identifies primary contacts who post about cold email or outbound sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    project,
    top_n_per_key,
)
from leadmill.functions.dates import parse_iso_date
from leadmill.functions.sql import case_when, literal
from leadmill.functions.text import blank_to_null
from leadmill.functions.urls import person_key
from leadmill.key_sets import apply_bloom_filter
from leadmill.settings import SignalRules

HIT_SNIPPET_LENGTH = 200
SIGNAL_SNIPPET_LENGTH = 160

POST_URL = f"coalesce({blank_to_null('post_url')}, {blank_to_null('share_url')})"
# Deduplication key for repeated deliveries of the same post.
POST_KEY_COLUMNS = ("person_key", "post_key")


def classify_deliveries(
    posts: DataFrame,
    rules: SignalRules,
    as_of: date,
    watched_profiles: DataFrame | None = None,
) -> DataFrame:
    """Derive each delivered post's key, date and topic tier, and drop the large ``content`` column.

    The full content is classified at read time so that it is never shuffled. ``posted_day`` is null
    outside the lookback window. Those rows are kept because a post's first delivery determines its
    date, even if a later delivery reports a different one. If persisted ``watched_profiles`` are given,
    a Bloom filter drops nearly all posts from other profiles before their content is scanned.
    """
    as_of_literal = literal(as_of)
    posts = add_pushdown_barrier(
        add_columns(posts, person_key=person_key("target_url")), "person_key"
    )
    posts = posts.filter("person_key IS NOT NULL")
    classified = add_columns(
        (
            posts
            if watched_profiles is None
            else apply_bloom_filter(posts, watched_profiles.select("person_key"))
        ),
        url=POST_URL,
        post_key="coalesce(concat('url ', url), concat('ord ', ord))",
        _day=parse_iso_date("posted_date"),
        posted_day=f"if(_day >= add_months({as_of_literal}, -{rules.post_months}) AND _day <= {as_of_literal}, _day, NULL)",
        _text="if(posted_day IS NULL, NULL, lower(content))",
        tier=case_when(
            [
                (rules.high_post_topics.found_in("_text"), "'HIGH'"),
                (rules.med_post_topics.found_in("_text"), "'MED'"),
            ]
        ),
        snippet=rf"if(tier IS NULL, NULL, replace(left(content, {HIT_SNIPPET_LENGTH}), '\n', ' '))",
    )
    return project(
        classified,
        "ord",
        *POST_KEY_COLUMNS,
        "url",
        "posted_date",
        "posted_day",
        "tier",
        "snippet",
    )


def dedupe_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping the first delivery of each."""
    return first_per_key(deliveries, POST_KEY_COLUMNS, ["ord"])


def get_latest_posts(posts: DataFrame, rules: SignalRules) -> DataFrame:
    """Return each profile's latest posts within the lookback window, numbered by ``post_no``."""
    return top_n_per_key(
        posts.filter("posted_day IS NOT NULL"),
        ["person_key"],
        ["posted_date DESC", "ord DESC"],
        rules.posts_per_profile,
        "post_no",
    )


def match_posts(latest_posts: DataFrame, targets: DataFrame) -> DataFrame:
    """Join on-topic posts to the target profiles. Reposts are attributed to the queried profile."""
    return latest_posts.filter("tier IS NOT NULL").join(
        targets.drop("ord"), "person_key"
    )


def select_best_posts(matched_posts: DataFrame) -> DataFrame:
    """Select the best post per domain, preferring the HIGH tier, then the latest date, then the highest ``ord``."""
    best_posts = aggregate(
        matched_posts,
        ["domain"],
        best="max(struct(tier = 'HIGH', posted_day, ord, tier, url, snippet))",
    )
    return project(
        best_posts,
        "domain",
        linkedin_post_topic="best.tier",
        linkedin_post_date="best.posted_day",
        linkedin_post_url="best.url",
        linkedin_post_snippet=f"left(best.snippet, {SIGNAL_SNIPPET_LENGTH})",
    )
