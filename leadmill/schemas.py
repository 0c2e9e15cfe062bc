"""Explicit schemas for the input tables, so that no job relies on schema inference.

``ord`` is a row's position in its source. It is the ordering key for every "first seen" and
"latest correction" rule, because file order is not preserved across partitions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SHARED_TYPES: dict[str, DataType] = {
    "ord": LongType(),
    "run_id": LongType(),
    "scraped_at": TimestampNTZType(),
    "fetched_at": TimestampNTZType(),
    "searched_at": TimestampNTZType(),
    "landed_at": TimestampNTZType(),
}


def build_schema(column_names: str, **type_overrides: DataType) -> StructType:
    """Build a schema from space-separated column names. Columns without a shared or explicit type are strings."""
    column_types = _SHARED_TYPES | type_overrides
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


_EMPLOYEE_SCHEMA = build_schema(
    "full_name first_name last_name headline linkedin_url job_level location experiences",
    location=build_schema("city country_code"),
    experiences=ArrayType(build_schema("company_linkedin_url job_title")),
)

SCHEMAS: dict[str, StructType] = {
    "registry_raw": build_schema(
        "ord company_name source_url website linkedin_url facebook_url hq_city hq_region "
        "hq_country hq_regions employee_range revenue_range industries primary_industry "
        "description founded_year company_type last_funding_type last_funding_amount "
        "last_funding_date founders num_founders cb_rank growth_confidence growth_score_tier "
        "operating_status scraped_at"
    ),
    "directory_raw": build_schema(
        "ord company_name source_url website category hq_city hq_region hq_country team_size "
        "min_project_size hourly_rate rating review_count tagline linkedin_url facebook_url "
        "twitter_url instagram_url founded_year hq_full_address scraped_at"
    ),
    "site_captures": build_schema("ord url content_type body fetched_at"),
    "employee_searches": build_schema(
        "ord domain company_name company_linkedin_url results searched_at",
        results=ArrayType(_EMPLOYEE_SCHEMA),
    ),
    "provider_items": build_schema("ord run_id kind payload landed_at"),
    "email_index": build_schema(
        "ord first_name last_name job_title email_address email_status person_linkedin_url "
        "org_domain"
    ),
    "contacts": build_schema(
        "ord domain company_name website company_type country hq_city hq_region headcount "
        "founded_year industries company_linkedin_url last_funding_type last_funding_amount "
        "last_funding_date full_name title person_linkedin_url dm_source email email_status",
        founded_year=IntegerType(),
    ),
    "job_postings": build_schema(
        "ord company_url company_name title posted_date url landed_at"
    ),
    "profile_posts": build_schema(
        "ord target_url content posted_date post_url share_url landed_at"
    ),
    "web_research": build_schema(
        "ord kind company_name job_title job_url found_on tools email_domain company_domain"
    ),
    "found_people": build_schema(
        "ord kind company_name domain full_name title person_linkedin_url email status"
    ),
    "landed_lines": build_schema("ord feed line landed_at"),
    "suffix_rules": build_schema("suffix_rule section"),
}
