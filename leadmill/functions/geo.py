"""SQL expressions for normalizing countries and parsing headquarters locations."""

from __future__ import annotations

from leadmill.functions.sql import case_when, is_in, map_lookup

# Postal abbreviations for the 50 US states and DC, and for the 13 Canadian provinces and territories.
US_STATES = (
    "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()
CANADIAN_PROVINCES = "AB BC MB NB NL NS NT NU ON PE QC SK YT".split()

UK_NATIONS = ("england", "scotland", "wales", "northern ireland")

# Market aliases used in country columns.
COUNTRY_ALIASES = {
    "US": ("united states", "usa", "us", "u.s.", "u.s.a.", "america"),
    "UK": ("united kingdom", "uk", "u.k.", "great britain", "britain", *UK_NATIONS),
    "CA": ("canada", "ca"),
    "AU": ("australia", "au", "aus"),
}

# Market aliases used in the last component of an agency card's location.
CARD_COUNTRY_ALIASES = {
    "US": ("united states", "usa"),
    "UK": ("united kingdom", "uk", *UK_NATIONS),
    "CA": ("canada",),
    "AU": ("australia",),
}

# Market aliases used in the path segments of listing page URLs.
URL_COUNTRY_ALIASES = {
    "US": ("us", "united-states"),
    "UK": ("uk", "united-kingdom", "gb"),
    "CA": ("ca", "canada"),
    "AU": ("au", "australia"),
}


def lookup_market(text: str, aliases_by_market: dict[str, tuple[str, ...]]) -> str:
    """Return the market with an alias that matches the entire text, ignoring case."""
    market_by_alias = {
        alias: market
        for market, aliases in aliases_by_market.items()
        for alias in aliases
    }
    return map_lookup(f"lower({text})", market_by_alias)


def country_to_market(country: str) -> str:
    """Map a trimmed country or uppercase state or province code to US, UK, CA or AU. A bare CA means Canada."""
    market_from_code = case_when(
        [
            (is_in(country, US_STATES), "'US'"),
            (is_in(country, CANADIAN_PROVINCES), "'CA'"),
        ]
    )
    return f"coalesce({lookup_market(country, COUNTRY_ALIASES)}, {market_from_code})"


def parse_registry_location(parts: str) -> dict[str, str]:
    """Extract city, region and country from the components of "city, region, country" or "city, country"."""
    return {
        "hq_city": f"get({parts}, 0)",
        "hq_region": f"if(size({parts}) > 2, get({parts}, 1), NULL)",
        "hq_country": f"if(size({parts}) > 1, try_element_at({parts}, -1), NULL)",
    }


def parse_card_location(parts: str) -> dict[str, str]:
    """Extract city, region and market from the components of a card's location. Here CA means California."""
    last_part = f"try_element_at({parts}, -1)"
    market_from_name = lookup_market(last_part, CARD_COUNTRY_ALIASES)
    return {
        "hq_city": f"get({parts}, 0)",
        "hq_region": f"get({parts}, 1)",
        "country": f"if({is_in(last_part, US_STATES)}, 'US', {market_from_name})",
    }
