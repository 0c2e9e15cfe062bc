"""Substring deduplication: use suffix automata to remove passages that appear in an earlier document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import DataFrame

from leadmill.frames import aggregate, add_columns, lookup, project, sort, union
from leadmill.functions.sql import is_in
from leadmill.llm.passages import (
    GROUP_BYTES,
    WORDS,
    remove_spans,
    find_candidate_passages,
)
from leadmill.llm.rows import DOC_KEY_COLUMNS, PassthroughTable, keyed
from leadmill.llm.scratch import ScratchDirectory
from leadmill.llm.suffix_automaton import SuffixAutomaton
from leadmill.llm.tasks import repartition_and_sort, map_partition_rows

_MAX_BROADCAST_SHARDS = 1024
_PASSAGE_COLUMNS = [*DOC_KEY_COLUMNS, "start", "echo", "data"]
_SPAN_SCHEMA = "_id long, _variant long, start long, end long"


def _match_passages(
    automaton: SuffixAutomaton, passages: Iterable[tuple], length: int
) -> Iterator[tuple]:
    """Index the reference passages, which come first and have a null start, then yield matching spans for the rest."""
    for *_, doc_id, variant, offset, echo, data in passages:
        if offset is None:
            automaton.add(data.split(), doc_id)
            continue
        for start, end in automaton.maximal_spans(data.split(), doc_id, length):
            yield doc_id, variant, offset + start, offset + end + echo


def _build_automata(reference: Iterator[tuple]) -> Iterator[tuple]:
    for shard_id, shard_passages in groupby(reference, itemgetter(0)):
        automaton = SuffixAutomaton()
        for _, doc_id, data in shard_passages:
            automaton.add(data.split(), doc_id)
        yield shard_id, automaton.saved()


def _match_broadcast_partition(
    passages: Iterator[tuple], automata: Broadcast, length: int
) -> Iterator[tuple]:
    for shard_id, shard_passages in groupby(passages, itemgetter(0)):
        yield from _match_passages(
            SuffixAutomaton(automata.value[shard_id]), shard_passages, length
        )


def _match_salted_partition(passages: Iterator[tuple], length: int) -> Iterator[tuple]:
    for _, bucket_passages in groupby(passages, itemgetter(0, 1)):
        yield from _match_passages(SuffixAutomaton(), bucket_passages, length)


def _build_reference_shards(passages: DataFrame) -> DataFrame:
    """Return each group's distinct passages that a later document could repeat.

    ``traffic`` is the total size in bytes of the group's passages, including duplicates.
    """
    distinct_df = aggregate(
        passages,
        ["group", "data"],
        _id="min(_id)",
        latest="max(_id)",
        copies="count(*)",
    )
    shards_df = add_columns(
        distinct_df,
        needed="_id < max(latest) OVER (PARTITION BY group)",
        traffic="sum(copies * length(data)) OVER (PARTITION BY group)",
    )
    return project(shards_df.filter("needed"), "group", "_id", "data", "traffic")


def _select_broadcast_shards(shard_stats_df: DataFrame, budget_bytes: int) -> list[int]:
    """Greedily select the shards with the highest ``traffic`` whose combined reference text fits the budget."""
    selected_ids = []
    for shard in (
        sort(shard_stats_df, ["traffic DESC", "group"])
        .limit(_MAX_BROADCAST_SHARDS)
        .collect()
    ):
        if shard["size"] <= budget_bytes:
            selected_ids.append(shard["group"])
            budget_bytes -= shard["size"]
    return selected_ids


def _match_by_broadcast(
    passages: DataFrame, reference: DataFrame, length: int
) -> DataFrame:
    """Build the automata on the executors and broadcast them, so that passages are matched without a shuffle."""
    reference = repartition_and_sort(
        project(reference, "group", "_id", "data"), ["group"], ["_id"]
    )
    automata_df = map_partition_rows(
        reference, _build_automata, "group long, automaton binary"
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))
    passages = project(passages, "group", *_PASSAGE_COLUMNS).sortWithinPartitions(
        "group"
    )
    return map_partition_rows(
        passages,
        partial(_match_broadcast_partition, automata=automata, length=length),
        _SPAN_SCHEMA,
    )


def _match_by_salted_shuffle(
    passages: DataFrame, reference: DataFrame, salt_counts_df: DataFrame, length: int
) -> DataFrame:
    """Shuffle passages by shard and salt (``lane``), replicating each reference shard once per salt to handle skew."""
    salt_count_expr = "coalesce(lanes, 1)"
    reference = add_columns(
        lookup(reference, salt_counts_df, ["group"]),
        lane=f"explode(sequence(0, {salt_count_expr} - 1))",
    )
    passages = add_columns(
        lookup(passages, salt_counts_df, ["group"]),
        lane=f"pmod(xxhash64(_id, _variant, start), {salt_count_expr})",
    )
    combined_df = project(
        union([reference, passages]), "group", "lane", *_PASSAGE_COLUMNS
    )
    combined_df = repartition_and_sort(
        combined_df, ["group", "lane"], ["start IS NOT NULL", "_id"]
    )
    return map_partition_rows(
        combined_df, partial(_match_salted_partition, length=length), _SPAN_SCHEMA
    )


def remove_earlier_passages(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_bytes: int = 2 << 20,
    lane_bytes: int = 256 << 10,
    shard_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are delimited by ASCII whitespace. The reference is the corpus itself, split into shards of at
    most ``shard_bytes`` (see ``passages``). Documents are streamed through the suffix automata of their
    candidate shards, and the matching statistics determine which spans to remove.

    The automata of the hottest shards are broadcast, up to ``broadcast_bytes`` of reference text; an
    automaton has at most two states and three transitions per word. The remaining shards are shuffled,
    with one salt bucket per ``lane_bytes`` of passages. None of the three sizes affects the result.

    Adds ``n_words``, ``n_removed``, ``n_spans`` and ``kept_text`` (the remaining words joined by spaces).

    Null text has no words, and texts are never truncated. Rows with the same id are not deduplicated
    against each other, so duplicate rows get the same result. Null ids sort last. Empty input produces
    no rows. Other columns are preserved unless they share a name with a result column.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    table = PassthroughTable(documents, "doc_id", "text")
    keyed_df = keyed(table.rows)
    with ScratchDirectory(documents.sparkSession) as scratch:
        passages_df = find_candidate_passages(
            keyed_df,
            WORDS,
            min_words,
            scratch,
            within_documents=False,
            group_bytes=shard_bytes,
        )
        reference_df = scratch.store(_build_reference_shards(passages_df))
        shard_stats_df = aggregate(
            reference_df, ["group"], size="sum(length(data))", traffic="max(traffic)"
        )
        is_broadcast = is_in(
            "group", _select_broadcast_shards(shard_stats_df, broadcast_bytes)
        )
        is_shuffled = f"NOT {is_broadcast}"
        salt_counts_df = project(
            shard_stats_df.filter(is_shuffled),
            "group",
            lanes=f"ceil(traffic / {lane_bytes})",
        )
        salt_counts_df = scratch.store(salt_counts_df.filter("lanes > 1"))
        spans_df = union(
            [
                _match_by_broadcast(
                    passages_df.filter(is_broadcast),
                    reference_df.filter(is_broadcast),
                    min_words,
                ),
                _match_by_salted_shuffle(
                    passages_df.filter(is_shuffled),
                    reference_df.filter(is_shuffled),
                    salt_counts_df,
                    min_words,
                ),
            ]
        )
        keyed_df = remove_spans(keyed_df, spans_df, WORDS)
    return table.result(
        keyed_df,
        n_words="_size",
        n_removed="_removed",
        n_spans="_runs",
        kept_text="_kept_text",
    )
