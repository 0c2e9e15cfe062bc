"""SQL expression builders for Unicode-aware trimming, blank handling and keyword matching."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from leadmill.functions.sql import literal

# The characters with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITESPACE = (
    " \t\n\r\v\f\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_LITERAL = literal(WHITESPACE)

# Word boundaries: no adjacent letter, digit or underscore. Java lookbehind counts UTF-16 code units,
# and a letter may be a surrogate pair, hence {1,2}.
WORD_START = r"(?<![\p{L}0-9_]{1,2})"
WORD_END = r"(?![\p{L}0-9_])"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"trim(BOTH {_WHITESPACE_LITERAL} FROM {text})"


def clean(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return f"nullif({trim(text)}, '')"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return f"coalesce(trim(LEADING {_WHITESPACE_LITERAL} FROM {text}) <> '', false)"


def blank_to_null(text: str) -> str:
    """Replace blank text with null, leaving other values unchanged."""
    return f"if({is_not_blank(text)}, {text}, NULL)"


def concat_non_null(separator: str, *parts: str) -> str:
    """Concatenate the non-null parts with a separator, returning null if the result is empty."""
    return f"nullif(concat_ws({literal(separator)}, {', '.join(parts)}), '')"


def matches(text: str, pattern: str) -> str:
    """Check whether a Java regex matches anywhere in the text."""
    return f"regexp_like({text}, {literal(pattern)})"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def extract_all(text: str, pattern: str, group: int = 0) -> str:
    """Extract a capture group from every match into an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def replace_all(text: str, pattern: str, replacement: str = "") -> str:
    """Replace every regex match in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def pieces(text: str, separators: str) -> str:
    """Split the text on any of the separator characters into an array of trimmed, non-empty strings."""
    escaped = re.escape(separators)
    return extract_all(text, rf"(?U)[^{escaped}\s](?:[^{escaped}]*[^{escaped}\s])?")


@dataclass(frozen=True)
class KeywordSet:
    """Lowercase keywords, matched as substrings, whole words or regex patterns."""

    substrings: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    patterns: tuple[str, ...] = ()

    def as_words(self) -> KeywordSet:
        """Return a copy in which substrings match only as whole words."""
        return KeywordSet(words=self.substrings + self.words, patterns=self.patterns)

    @property
    def regex(self) -> str:
        """A single Java regex that matches any of the keywords."""
        options = [*map(re.escape, self.substrings)]
        if self.words:
            options.append(_word_pattern(self.words))
        literal_patterns = (
            [
                f"{_first_letter_lookahead(self.substrings + self.words)}(?:{'|'.join(options)})"
            ]
            if options
            else []
        )
        return "|".join([*literal_patterns, *self.patterns]) or "(?!)"

    def found_in(self, lowercase_text: str) -> str:
        """Build a predicate equivalent to ``regex`` using substring searches, which are faster on long text.

        The column must already be lowercase. Terms that share a word are checked only if that word is present.
        """
        predicates = {
            word: matches(lowercase_text, _word_pattern([word])) for word in self.words
        }
        predicates |= {
            term: f"contains({lowercase_text}, {literal(term)})"
            for term in self.substrings
        }
        clauses = [matches(lowercase_text, pattern) for pattern in self.patterns]
        while predicates:
            candidates = (
                word
                for term in predicates
                for word in re.findall(r"\w{4,}", term) or [term]
            )
            common_word = max(
                candidates, key=lambda word: sum(word in term for term in predicates)
            )
            any_match = " OR ".join(
                [
                    predicates.pop(term)
                    for term in list(predicates)
                    if common_word in term
                ]
            )
            clauses.append(
                f"(contains({lowercase_text}, {literal(common_word)}) AND ({any_match}))"
            )
        return f"({' OR '.join(clauses) or 'false'})"


def _word_pattern(words: Sequence[str]) -> str:
    return f"{WORD_START}(?:{'|'.join(map(re.escape, words))}){WORD_END}"


def _first_letter_lookahead(terms: Sequence[str]) -> str:
    """Build a lookahead on the terms' leading characters, so most positions fail without trying each term."""
    chars_by_position = list(zip(*terms, strict=False))[:3]
    return (
        "(?="
        + "".join(
            f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in chars_by_position
        )
        + ")"
    )


def contains_keyword(text: str, keywords: KeywordSet) -> str:
    """Check whether the text contains any of the keywords, ignoring case. Never returns null."""
    return f"coalesce({matches(f'lower({text})', keywords.regex)}, false)"
