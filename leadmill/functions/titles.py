"""SQL expression builders that classify job titles by seniority and eligibility for sales outreach."""

from __future__ import annotations

from dataclasses import dataclass

from leadmill.functions.sql import case_when, map_lookup
from leadmill.functions.text import WORD_END, WORD_START, KeywordSet, contains_keyword

SALES_LEADER = 1
SALES_GROWTH = 2
FOUNDER = 3
OTHER = 4
SENIORITY_LABELS = {
    SALES_LEADER: "Sales Leader",
    SALES_GROWTH: "Sales/Growth",
    FOUNDER: "Founder/CEO",
    OTHER: "Other",
}

# (seniority rank, keywords) pairs in evaluation order; the first match wins.
SeniorityTiers = tuple[tuple[int, KeywordSet], ...]

_LEADER_TERMS = (
    "vp sales",
    "vp of sales",
    "head of sales",
    "sales director",
    "director of sales",
    "chief revenue",
    "cro",
)
_FOUNDER_TERMS = ("founder", "ceo", "chief executive", "owner")

# Used when people are first ingested from a provider.
DISCOVERY_TIERS: SeniorityTiers = (
    (SALES_LEADER, KeywordSet(_LEADER_TERMS)),
    (
        SALES_GROWTH,
        KeywordSet(("growth", "revops", "revenue operations", "revenue ops")),
    ),
    (FOUNDER, KeywordSet(_FOUNDER_TERMS)),
)

# Used for qualification and scoring.
QUALIFY_TIERS: SeniorityTiers = (
    (
        SALES_LEADER,
        KeywordSet(
            (
                *_LEADER_TERMS,
                "chief sales",
                "head of revenue",
                "vp revenue",
                "vp of revenue",
            )
        ),
    ),
    (
        SALES_GROWTH,
        KeywordSet(
            (
                "revops",
                "revenue operations",
                "sales manager",
                "business development",
                "account executive",
                "sdr",
                "bdr",
                "sales development",
                "head of growth",
                "vp growth",
                "vp of growth",
            )
        ),
    ),
    (FOUNDER, KeywordSet((*_FOUNDER_TERMS, "president"))),
)

# Used for people found by email recovery, where founders take precedence.
RECOVERY_TIERS: SeniorityTiers = (
    (FOUNDER, KeywordSet(("founder", "ceo", "chief executive", "president"))),
    (
        SALES_LEADER,
        KeywordSet(
            (
                "chief revenue",
                "vp",
                "director of sales",
                "head of sales",
                "head of revenue",
                "head of growth",
                "head of business",
            ),
            words=("cro",),
        ),
    ),
    (
        SALES_GROWTH,
        KeywordSet(
            ("sales", "growth", "business development", "revenue"), words=("bdr", "sdr")
        ),
    ),
)


@dataclass(frozen=True)
class TitleRules:
    """Keyword sets used to classify job titles."""

    discovery: SeniorityTiers = DISCOVERY_TIERS
    qualify: SeniorityTiers = QUALIFY_TIERS
    recovery: SeniorityTiers = RECOVERY_TIERS
    # Titles indicating that the company has a sales team.
    sales: KeywordSet = KeywordSet(
        ("revenue", "business development"), words=("sales", "cro", "bdr", "sdr")
    )
    # Vice presidents of sales are never contacted.
    sales_vp: KeywordSet = KeywordSet(
        patterns=(
            rf"{WORD_START}(?:(?:[se]\.?)?v\.?p|vice president){WORD_END}"
            rf"[^\n]*{WORD_START}sales{WORD_END}",
        )
    )
    founder: KeywordSet = KeywordSet(("founder",))
    # Titles that sound senior but have no purchasing authority.
    non_buyer: KeywordSet = KeywordSet(
        ("assistant", "board member", "board of advisor", "product owner"),
        words=("advisor", "investor", "coach"),
    )
    executive: KeywordSet = KeywordSet(
        ("chief executive",),
        words=("ceo", "owner"),
        patterns=(r"(?s:^(?!.*vice president).*president)",),
    )
    # Roles in which a recent hire counts as a buying signal.
    leader: KeywordSet = KeywordSet(
        (
            "head of sales",
            "head of growth",
            "head of revenue",
            "head of business development",
            "chief revenue",
            "chief commercial",
        ),
        words=("cro",),
        patterns=(r"(?:vp|vice president|director)[^\n]*sales", r"vp[^\n]*growth"),
    )


def to_whole_word_tiers(tiers: SeniorityTiers) -> SeniorityTiers:
    """Convert the tiers to whole-word matching, so that "Microservices" does not match "CRO"."""
    return tuple((rank, keywords.as_words()) for rank, keywords in tiers)


def seniority_rank(title: str, tiers: SeniorityTiers) -> str:
    """Return the rank of the first tier that matches the title, or ``OTHER`` if none does."""
    return case_when(
        ((contains_keyword(title, keywords), rank) for rank, keywords in tiers), OTHER
    )


def seniority_label(rank: str) -> str:
    """Map a seniority rank to its display name."""
    return map_lookup(rank, SENIORITY_LABELS)


def role_flags(title: str, rules: TitleRules) -> dict[str, str]:
    """Build expressions for ``is_sales``, ``excluded_vp_sales`` and ``is_contact``, which depends on the first two."""
    return {
        "is_sales": contains_keyword(title, rules.sales),
        "excluded_vp_sales": contains_keyword(title, rules.sales_vp),
        "is_contact": case_when(
            [
                ("excluded_vp_sales", "false"),
                (contains_keyword(title, rules.founder), "true"),
                (contains_keyword(title, rules.non_buyer), "false"),
                (contains_keyword(title, rules.executive), "true"),
            ],
            otherwise="is_sales",
        ),
    }
