"""Build a trie of shared conversation prefixes by bottom-up aggregation (truncation peeling).

Aggregation starts at the maximum depth. It merges the conversations that end there with the nodes carried up
from the level below, drops the last turn of each and regroups, so nodes and their totals are computed together.

With one shuffle per depth, a single long conversation would determine the number of stages. Instead, Spark
range-partitions the conversations by their turns, which keeps subtrees together and spreads a hot prefix over
many tasks, and each task aggregates its own range. Only nodes on a range's first and last path can have members
in other partitions. They stay *open* until a second pass over those two boundary paths per partition closes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadmill.frames import aggregate, add_or_replace_columns, lookup, project, union
from leadmill.llm.scratch import materialize_parquet
from leadmill.llm.tasks import map_partition_rows

_KEY_BYTES = 16
# Ids that differ only in this many low bits are serialized as one block of at most 65,536 ids.
_ID_BLOCK_BITS = 16
_NODE_SCHEMA = """
    conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    tokens long, node binary, parent binary, was_open boolean, is_open boolean"""


def _hash_key(expr: str) -> str:
    return f"substring(unhex(sha2({expr}, 256)), 1, {_KEY_BYTES})"


class _Prefix(NamedTuple):
    """The first ``depth`` turns of a conversation. ``shorter`` is the parent prefix, without the last turn."""

    key: bytes
    depth: int
    tokens: int
    shorter: _Prefix | None


@dataclass(slots=True)
class _Node:
    """A prefix with running totals over the conversations and closed children merged into it."""

    prefix: _Prefix
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    was_open: bool = False

    def add(self, other: _Node, children: int) -> None:
        if other.n_convs:
            self.conv_id = (
                min(self.conv_id, other.conv_id) if self.n_convs else other.conv_id
            )
        self.n_convs += other.n_convs
        self.n_children += children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens

    def close(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.prefix.tokens

    def row(self, parent_conv_id: int | None = None, is_open: bool = False) -> tuple:
        key, depth, tokens, parent_prefix = self.prefix
        totals = self.n_convs, self.n_children, self.n_leaves, self.saved_tokens
        parent_key = parent_prefix and parent_prefix.key
        return (
            self.conv_id,
            depth,
            parent_conv_id,
            *totals,
            tokens,
            key,
            parent_key,
            self.was_open,
            is_open,
        )


def _close_nodes(
    input_nodes: Iterable[_Node], open_keys: Container[bytes], open_nodes: list[_Node]
) -> Iterator[tuple]:
    """Aggregate nodes sorted deepest first, yielding a row per closed node and appending the rest to ``open_nodes``.

    Each row is emitted one level later, once its parent's id is known. That id stays null if the parent is open.
    """
    input_nodes = iter(input_nodes)
    next_node = next(input_nodes, None)
    level: dict[bytes, _Node] = {}
    closed_nodes: list[_Node] = []
    for depth in range(next_node.prefix.depth if next_node else -1, -1, -1):
        while next_node and next_node.prefix.depth == depth:
            if existing := level.get(next_node.prefix.key):
                next_node.add(existing, existing.n_children)
                next_node.was_open |= existing.was_open
            level[next_node.prefix.key], next_node = next_node, next(input_nodes, None)
        for child in closed_nodes:
            key = child.prefix.shorter.key
            yield child.row(None if key in open_keys else level[key].conv_id)

        nodes, level, closed_nodes = level, {}, []
        for key, node in nodes.items():
            parent_prefix = node.prefix.shorter
            parent = parent_prefix and level.setdefault(
                parent_prefix.key, _Node(parent_prefix)
            )
            if key in open_keys:
                node.was_open = True
                open_nodes.append(node)
                continue
            node.close()
            closed_nodes.append(node)
            if parent:
                parent.add(node, children=1)
    yield from (root.row() for root in closed_nodes)


def _make_terminal_node(conv_id: int, path: bytes, tokens: list[int]) -> _Node:
    digest = hashlib.sha256()
    prefix = _Prefix(digest.digest()[:_KEY_BYTES], 0, 0, None)
    for depth, token_count in enumerate(tokens, 1):
        digest.update(path[(depth - 1) * _KEY_BYTES : depth * _KEY_BYTES])
        prefix = _Prefix(digest.digest()[:_KEY_BYTES], depth, token_count, prefix)
    return _Node(prefix, conv_id, n_convs=1)


def _collect_path_keys(prefix: _Prefix | None) -> set[bytes]:
    keys = set()
    while prefix:
        keys.add(prefix.key)
        prefix = prefix.shorter
    return keys


def _blocks(paths: Iterator[tuple], block_turns: int) -> Iterator[list[_Node]]:
    block, turn_count = [], 0
    for path in paths:
        block.append(_make_terminal_node(*path))
        turn_count += block[-1].prefix.depth + 1
        if turn_count >= block_turns:
            yield block
            block, turn_count = [], 0
    if block:
        yield block


def _close_partition_nodes(paths: Iterator[tuple], block_turns: int) -> Iterator[tuple]:
    """Aggregate a partition's sorted conversations block by block, carrying open nodes over to the next block."""
    first_path_keys: set[bytes] = set()
    open_nodes: list[_Node] = []
    for block in _blocks(paths, block_turns):
        first_path_keys = first_path_keys or _collect_path_keys(block[0].prefix)
        input_nodes, open_nodes = (
            sorted(open_nodes + block, key=lambda node: -node.prefix.depth),
            [],
        )
        yield from _close_nodes(
            input_nodes,
            first_path_keys | _collect_path_keys(block[-1].prefix),
            open_nodes,
        )
    yield from (node.row(is_open=True) for node in open_nodes)


def _close_boundary_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge and close the nodes left open at partition boundaries.

    Every open node's parent has its own input row, so each prefix only needs a link to its immediate parent.
    """
    input_nodes = (
        _Node(
            _Prefix(
                key,
                depth,
                tokens,
                parent_key and _Prefix(parent_key, depth - 1, 0, None),
            ),
            conv_id,
            *totals,
            True,
        )
        for conv_id, depth, _, *totals, tokens, key, parent_key, _, _ in rows
    )
    return _close_nodes(input_nodes, (), [])


def _hash_id_lists(blocks: Iterator[tuple]) -> Iterator[tuple]:
    for node, node_blocks in groupby(blocks, itemgetter(0)):
        digest = hashlib.sha256()
        for index, (_, _, ids) in enumerate(node_blocks):
            digest.update(f",{ids}".encode() if index else ids.encode())
        yield node, digest.hexdigest()


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    A node's members are the conversations that start with its turns, and its subtree includes the node itself.
    Its columns are ``node`` (its key), ``parent`` (the parent's key), ``conv_id`` (the smallest member id),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``tokens`` (the size of its last
    turn) and ``saved_tokens`` (the subtree's savings if each shared turn is processed once, not once per member).
    """

    nodes: DataFrame
    endings: DataFrame
    _turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn, which are null for the root."""
        depth_expr = (
            "bigint(row_number() OVER (PARTITION BY conv_id ORDER BY turn, key))"
        )
        numbered_turns = project(
            self._turns, "conv_id", "role", "text", depth=depth_expr
        )
        return self.nodes.join(numbered_turns, ["conv_id", "depth"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-joined ids that end at each node.

        The ids are serialized in parallel in bounded blocks, which are then hashed incrementally.
        """
        blocks = project(
            self.endings,
            "node",
            "conv_id",
            block=f"shiftright(conv_id, {_ID_BLOCK_BITS})",
        )
        id_list_expr = (
            "array_join(cast(sort_array(collect_list(conv_id)) AS array<string>), ',')"
        )
        blocks = aggregate(blocks, ["node", "block"], ids=id_list_expr).repartition(
            "node"
        )
        digests = map_partition_rows(
            blocks.sortWithinPartitions("node", "block"),
            _hash_id_lists,
            "node binary, ends_sha256 string",
        )
        joined = self.nodes.join(digests.hint("shuffle_hash"), "node", "left")
        return project(
            joined,
            *self.nodes.columns,
            ends_sha256="coalesce(ends_sha256, sha2('', 256))",
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "octet_length(text)",
    block_turns: int = 100_000,
) -> PrefixTrie:
    """Build the trie of distinct conversation prefixes from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tokens`` is a SQL expression for the size of a turn, and must give the same value for identical turns. Every
    ``conv_id`` in ``conversations`` is also included, even if it has no turns. Turns are compared by 128 bits of
    SHA-256, so no text is shuffled. Each task holds ``block_turns`` turns plus its longest conversation in memory;
    this setting does not affect the result.

    Turns are ordered by ``turn``, nulls first. Ties are broken by hash, consistently across conversations, and
    duplicate rows count as repeated turns. A null role or text is treated as empty, and texts may have any length.
    Rows with a null ``conv_id`` are ignored, as are other columns. An empty input gives no nodes, not even a root.
    """
    turns = turns.selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '')",
        "coalesce(text, '')",
        f"bigint({tokens})",
    )
    turns = turns.toDF("conv_id", "turn", "role", "text", "tokens")
    turns = add_or_replace_columns(
        turns,
        tokens="coalesce(tokens, 0)",
        key=_hash_key("concat(octet_length(role), ':', role, text)"),
    )
    steps = project(turns, "conv_id", step="struct(turn, key, tokens)")
    if conversations is not None:
        steps = union([steps, project(conversations, conv_id="bigint(conv_id)")])
    paths = aggregate(
        steps.filter("conv_id IS NOT NULL"),
        ["conv_id"],
        steps="sort_array(collect_list(step))",
    )
    path_expr = "unhex(array_join(transform(steps.key, key -> hex(key)), ''))"
    paths = materialize_parquet(
        project(paths, "conv_id", path=path_expr, tokens="steps.tokens")
    )

    partition_nodes = materialize_parquet(
        map_partition_rows(
            paths.orderBy("path", "conv_id"),
            partial(_close_partition_nodes, block_turns=block_turns),
            _NODE_SCHEMA,
        )
    )
    closed_nodes = partition_nodes.filter("NOT is_open")
    boundary_nodes = (
        partition_nodes.filter("is_open")
        .repartition(1)
        .sortWithinPartitions("depth", ascending=False)
    )
    deferred_nodes = materialize_parquet(
        union(
            [
                closed_nodes.filter("was_open"),
                map_partition_rows(boundary_nodes, _close_boundary_nodes, _NODE_SCHEMA),
            ]
        )
    )

    # Backfill parent_conv_id, which is missing only for children of nodes that were open.
    nodes = union([closed_nodes.filter("NOT was_open"), deferred_nodes]).drop(
        "was_open", "is_open"
    )
    unresolved_nodes = nodes.filter("parent_conv_id IS NULL").drop("parent_conv_id")
    backfilled_nodes = lookup(
        unresolved_nodes,
        project(deferred_nodes, parent="node", parent_conv_id="conv_id"),
        ["parent"],
    )
    nodes = union([nodes.filter("parent_conv_id IS NOT NULL"), backfilled_nodes])
    return PrefixTrie(nodes, project(paths, "conv_id", node=_hash_key("path")), turns)
