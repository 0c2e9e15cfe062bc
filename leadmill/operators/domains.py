"""Extract registrable ("root") domains, the key that identifies a company across all sources."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from leadmill.frames import add_pushdown_barrier, add_columns, lookup, project
from leadmill.functions.sql import case_when, is_in
from leadmill.functions.text import replace_all
from leadmill.functions.urls import extract_host

# The full public suffix list has about 10,000 rules.
MAX_INLINE_RULES = 20_000


class SuffixList:
    """Applies the ICANN section of a public suffix list to DataFrame columns.

    Rules are grouped by shape: ``co.uk`` has shape ``x.x``, ``*.ck`` has ``*.x`` and ``!www.ck``
    has ``!x.x``. Each host needs one membership test per shape. Up to ``max_inline_rules`` rules are
    inlined in the query plan as hash sets, avoiding a join or shuffle; longer lists fall back to joins.
    """

    def __init__(
        self, suffix_rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
    ):
        self._rules = project(
            suffix_rules.filter("section = 'icann'"),
            rule="trim(LEADING '!' FROM suffix_rule)",
            shape=replace_all("suffix_rule", "[^.!*]+", "x"),
        )
        self._inline: dict[str, list[str]] = defaultdict(list)
        collected_rules = self._rules.limit(max_inline_rules + 1).collect()
        if len(collected_rules) <= max_inline_rules:
            for rule, shape in collected_rules:
                self._inline[shape].append(rule)
            shapes = list(self._inline)
        else:
            shapes = [
                row.shape for row in self._rules.select("shape").distinct().collect()
            ]
        # Exception rules take precedence, followed by the longest rule.
        self._shapes = sorted(
            shapes, key=lambda s: (not s.startswith("!"), -s.count("."), s)
        )

    def add_root_domains(self, df: DataFrame, /, **address_exprs: str) -> DataFrame:
        """Add one column per keyword argument with the root domain of its URL, host or email expression.

        The value is null unless the host has a known suffix preceded by a non-empty label.
        """
        df = add_columns(
            df,
            **{
                f"_{name}_host": extract_host(expr)
                for name, expr in address_exprs.items()
            },
        )
        columns = {}
        for name in address_exprs:
            host_column = f"_{name}_host"
            depth_column = f"_{name}_depth"
            branches = []
            for index, shape in enumerate(self._shapes):
                df, matches_rule = self._test(
                    df, host_column, shape, f"_{name}_rule{index}"
                )
                branches.append(
                    (matches_rule, shape.count(".") + (not shape.startswith("!")))
                )
            domain = f"substring_index({host_column}, '.', -{depth_column} - 1)"
            suffix = f"substring_index({host_column}, '.', -{depth_column})"
            columns[depth_column] = case_when(branches, otherwise="int(NULL)")
            columns[name] = (
                f"if({domain} <> {suffix} AND NOT startswith({domain}, '.'), {domain}, NULL)"
            )
        temp_names = [
            "host",
            "depth",
            *(f"rule{index}" for index in range(len(self._shapes))),
        ]
        df = add_columns(df, **columns).drop(
            *(
                f"_{name}_{temp_name}"
                for name in address_exprs
                for temp_name in temp_names
            )
        )
        return add_pushdown_barrier(df, *address_exprs)

    def _test(
        self, df: DataFrame, host_column: str, shape: str, flag_column: str
    ) -> tuple[DataFrame, str]:
        """Return a DataFrame and a predicate on it that checks whether the host ends in a rule of this shape."""
        labels = shape.lstrip("!").split(".")
        host_suffix = f"substring_index({host_column}, '.', -{len(labels)})"
        if "*" in labels:
            wildcard_replacement = ".".join(
                "*" if label == "*" else f"${group}"
                for group, label in enumerate(labels, 1)
            )
            host_suffix = replace_all(
                host_suffix,
                "^" + "[.]".join(["([^.]*+)"] * len(labels)),
                wildcard_replacement,
            )
        if self._inline:
            return df, is_in(host_suffix, self._inline[shape])
        rules = project(
            self._rules.filter(is_in("shape", [shape])),
            _tail="rule",
            **{flag_column: "true"},
        )
        return (
            lookup(
                add_columns(df, _tail=host_suffix), rules.distinct(), ["_tail"]
            ).drop("_tail"),
            flag_column,
        )
