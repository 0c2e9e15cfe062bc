"""Evaluate text quality with count-based heuristics and a score for similarity to trusted documents.

The score is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023): the log-likelihood ratio of a text's hashed unigrams and bigrams under
two multinomials, one fitted on trusted documents and one on the raw corpus. Everything is native Spark SQL.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.frames import aggregate, add_columns, project, sort
from leadmill.functions.sql import literal, struct
from leadmill.llm.expressions import let, hash_pairs
from leadmill.llm.rows import PassthroughTable

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = literal("[#*$%&|<>]")
# Tokenize punctuation separately, so that noise attached to a word is not mistaken for a rare word.
_TOKEN_PATTERN = literal(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+")
# Weights are integers in thousandths of a nat, so scores do not depend on summation order.
_WEIGHT_SCALE = 1000
_PSEUDO_COUNT = 16


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet for word count, share of words in repeated windows, and score.

    The score is in nats per n-gram. Typical text scores about 0, since it is equally likely under both
    multinomials, so ``min_score`` is set slightly below that.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.3


def _ngram_hashes(text_expr: str) -> str:
    token_hashes = f"transform(regexp_extract_all({text_expr}, {_TOKEN_PATTERN}, 0), token -> xxhash64(token))"
    return let(f"concat(tokens, {hash_pairs('tokens')})", tokens=token_hashes)


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 14,
    max_trusted: int = 20_000,
) -> list[int]:
    """Return each hash bucket's log ratio of relative frequency among trusted n-grams to that among all n-grams.

    The raw multinomial is fitted on every document. The trusted one uses documents whose ``doc_id`` is in
    ``trusted_ids``, capped at a deterministic pseudo-random sample of ``max_trusted`` ids to bound the broadcast
    size. The raw counts are scaled to the trusted total and both get the same additive smoothing, so sparse
    buckets get small weights, and all weights are 0 if there are no trusted documents. Null and duplicate
    ids in ``trusted_ids`` are ignored.
    """
    trusted_sample = sort(
        project(trusted_ids, "doc_id").dropna().distinct(),
        ["xxhash64(doc_id)", "doc_id"],
    )
    trusted_sample = add_columns(trusted_sample.limit(max_trusted), is_trusted="true")
    labeled_docs = project(documents, "doc_id", "text").join(
        F.broadcast(trusted_sample), "doc_id", "left"
    )
    ngrams = project(
        labeled_docs, "is_trusted", ngram=f"explode({_ngram_hashes('text')})"
    )
    ngrams = add_columns(ngrams, bucket=f"pmod(ngram, {buckets})")
    counts = aggregate(
        ngrams, ["bucket"], raw="count(*)", trusted="count(is_trusted)"
    ).collect()

    scale = sum(row.trusted for row in counts) / max(sum(row.raw for row in counts), 1)
    weights = [0] * buckets
    for bucket, raw_count, trusted_count in counts:
        weights[bucket] = round(
            _WEIGHT_SCALE
            * log((trusted_count + _PSEUDO_COUNT) / (raw_count * scale + _PSEUDO_COUNT))
        )
    return weights


def _count_repeated_words(words_expr: str) -> str:
    """Build SQL that counts the words covered by 8-word windows repeated within the text, compared by 64-bit hash."""
    is_duplicate = "(w, i) -> w.hash = get(ordered, i - 1).hash OR w.hash = get(ordered, i + 1).hash"
    covered_lengths = "zip_with(starts, slice(starts, 2, size(starts)), (at, next) -> least(next - at, 8))"
    covered_count = let(
        f"aggregate({covered_lengths}, 0L, (total, reach) -> total + reach)",
        ordered=f"sort_array(transform(eights, (hash, at) -> {struct(hash='hash', at='at')}))",
        starts=f"sort_array(transform(filter(ordered, {is_duplicate}), w -> w.at))",
    )
    return let(
        f"if(size(array_distinct(eights)) = size(eights), 0L, {covered_count})",
        twos=hash_pairs(words_expr),
        fours=hash_pairs("twos", 2),
        eights=hash_pairs("fours", 4),
    )


def evaluate_quality(
    documents: DataFrame, weights: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each ``text`` without a shuffle.

    ``weights`` comes from ``fit_log_ratios``. Words are delimited by ASCII whitespace. Adds ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in 8-word windows that occur more than once), ``base_failed`` (failed the
    count-based rules), ``kept`` and ``score`` (the mean n-gram weight).

    A null or empty text has zero counts and a score of 0, and fails. Texts are never truncated. A score equal
    to the threshold passes. Rows are evaluated independently, so ids and duplicate rows have no effect. An
    empty input gives no rows. Other columns are passed through unless their names collide with a result column.
    """
    table = PassthroughTable(documents, "text")
    total_weight = f"aggregate(ngrams, 0L, (total, ngram) -> total + weights[pmod(ngram, {len(weights)})])"
    metrics = let(
        struct(
            n_words="bigint(size(words))",
            word_chars="bigint(length(concat_ws('', words)))",
            n_symbols=f"bigint(regexp_count(body, {_SYMBOL_PATTERN}))",
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
            n_repeat_words=_count_repeated_words("words"),
            score=f"{total_weight} / greatest(size(ngrams), 1) / {_WEIGHT_SCALE}",
        ),
        body="coalesce(text, '')",
        words=f"regexp_extract_all(body, {_WORD_PATTERN}, 0)",
        lines=rf"filter(split(body, '\n'), line -> line RLIKE {_WORD_PATTERN})",
        ngrams=_ngram_hashes("body"),
        weights=f"from_json('{json.dumps(weights, separators=(',', ':'))}', 'array<bigint>')",
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return table.result(
        project(table.rows, "*", f"inline(array({metrics}))"),
        **{name: name for name in count_columns},
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        kept=f"NOT base_failed AND score >= {rules.min_score}",
        score="score",
    )
