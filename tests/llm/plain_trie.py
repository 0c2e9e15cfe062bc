"""Reference implementation of the conversation trie, built recursively from the root."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def reference_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    rows = Counter()

    def visit(conv_ids, depth, parent_conv_id, text):
        ended_ids, children = [], defaultdict(list)
        for conv_id in conv_ids:
            turns = conversations[conv_id]
            (children[turns[depth]] if depth < len(turns) else ended_ids).append(
                conv_id
            )
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], turn[1])
            for turn, child_ids in children.items()
        ]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_tokens = (len(conv_ids) - 1) * len(text.encode()) + sum(
            saved_tokens for _, saved_tokens in child_stats
        )
        digest = sha256(",".join(map(str, ended_ids)).encode()).hexdigest()
        rows[
            conv_ids[0],
            depth,
            parent_conv_id,
            len(conv_ids),
            len(children),
            n_leaves,
            saved_tokens,
            digest,
        ] += 1
        return n_leaves, saved_tokens

    visit(sorted(conversations), 0, None, "")
    return rows
