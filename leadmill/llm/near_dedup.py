"""Group near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

Candidate pairs are never materialised. The documents in a bucket are assigned to the *neighbourhood* of the bucket's
smallest id, its *pivot*, and each pair is handled in the first neighbourhood that contains both. A task screens the
pairs of one block without their texts (see ``pair_screen``). Text is joined only for members of a candidate pair,
and the verification task skips pairs that union-find has already connected and returns a spanning forest.

A neighbourhood that is too large for one block is first regrouped with the prefix filter (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), which has no false negatives and separates
documents that only share boilerplate. A neighbourhood that is still oversized is a *family*. It is hash-partitioned
into blocks twice, which connects near-identical documents, and only members left outside the largest component
are compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    first_per_key,
    lookup,
    project,
    top_n_per_key,
    union,
)
from leadmill.key_sets import apply_bloom_filter
from leadmill.llm.arrays import mix64, slice_batches
from leadmill.llm.pair_screen import BlockMember, find_candidate_pairs, parity_bits
from leadmill.llm.rows import (
    DOC_KEY_COLUMNS,
    NULL_ID,
    TEXT_BYTES,
    PassthroughTable,
    join_on_doc_key,
    keyed,
)
from leadmill.llm.scratch import ScratchDirectory, materialize_parquet
from leadmill.llm.superminhash import (
    compute_band_hashes,
    hash_shingles,
    encode_shingles,
    compute_signatures,
)
from leadmill.llm.tasks import repartition_and_sort, map_partition_rows
from leadmill.operators.identity import connected_components
from leadmill.runtime import run_concurrently

_SLICE_BYTES = 512 << 10
# Number of members sampled from an oversized neighbourhood to estimate its common shingles. This only affects
# the shingle order for the prefix filter, which is exact under any order.
_ORDERING_SAMPLE_SIZE = 12
_BLOCK_MEMBER_COLUMNS = ["block", "size", "parity", "met", "component"]
# Intermediate tables get one file per this many corpus documents or shingles, whichever gives more files.
_DOCUMENTS_PER_FILE = 8192
_SHINGLES_PER_FILE = 2_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    With 32 bands of 4 rows, the probability that a pair shares no band is about 5e-8 at 80 percent similarity and
    about 6e-11 at 85 percent. A block holds about ``block_shingles`` or ``block_documents``, whichever
    is reached first; these two limits do not affect recall.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 512_000
    block_documents: int = 512

    def links(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Return whether two full shingle sets meet the Jaccard similarity threshold."""
        intersection_size = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(one) + len(other) - intersection_size
        )

    def blocks_for(self, documents: str, shingles: str) -> str:
        """Build SQL for the number of blocks needed for the given document count and total shingle count."""
        return f"ceil(greatest(({documents}) / {self.block_documents}, ({shingles}) / {self.block_shingles}))"


class _IntermediateTables:
    """Writes intermediate tables with a file count that scales with the corpus and is at least the number of cores.

    Most of these tables hold a small fraction of the corpus. With one file per shuffle partition, creating and
    committing the files would take far longer than computing their rows.
    """

    def __init__(self, scratch: ScratchDirectory, sketches: DataFrame):
        spark = sketches.sparkSession
        file_count_expr = f"ceil(greatest(count(*) / {_DOCUMENTS_PER_FILE}, sum(size) / {_SHINGLES_PER_FILE}))"
        self.scratch = scratch
        self.files = max(
            aggregate(sketches, files=file_count_expr).first().files,
            spark.sparkContext.defaultParallelism,
        )
        self._is_worth_packing = 2 * self.files < int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def packed(self, rows: DataFrame) -> DataFrame:
        """Repartition evenly to one partition per file, if that is less than half the shuffle partition count."""
        return rows.repartition(self.files) if self._is_worth_packing else rows

    def store(self, rows: DataFrame) -> DataFrame:
        """Coalesce and store rows whose final stage is cheap enough to run in the write tasks."""
        return self.scratch.store(rows.coalesce(self.files))

    def store_packed(self, rows: DataFrame) -> DataFrame:
        """Store rows whose final stage needs full parallelism because it compares pairs or holds a hash table."""
        return self.scratch.store(self.packed(rows))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingle_sets = hash_shingles(batch["data"], similarity.shingle_words)
        band_hashes = compute_band_hashes(
            compute_signatures(shingle_sets, similarity.bands * similarity.band_rows),
            similarity.bands,
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY_COLUMNS},
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "parity": pa.array(map(parity_bits, shingle_sets), pa.binary()),
                "buckets": pa.array(
                    list(band_hashes.view(np.int64)), pa.list_(pa.int64())
                ),
            }
        )


def _find_common_shingles(
    samples: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for pivot, texts in samples:
        shingle_sets = hash_shingles(
            pa.array(texts, pa.binary()), similarity.shingle_words
        )
        hashes, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        yield pivot, hashes[counts > 1].tobytes()


def _compute_prefixes(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each member's shingle prefix, with common shingles ordered last. Similar members' prefixes must overlap."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingle_sets = hash_shingles(batch["data"], similarity.shingle_words)
        prefixes = []
        salts = mix64(batch["pivot"].to_numpy().view(np.uint64))
        for shingles, salt, common_shingles in zip(
            shingle_sets, salts, batch["common"].to_pylist(), strict=True
        ):
            is_common = np.isin(
                shingles, np.frombuffer(common_shingles, np.uint64), assume_unique=True
            )
            prefix_length = len(shingles) * (100 - similarity.percent) // 100 + 1
            prefixes.append(
                (
                    np.concatenate((shingles[~is_common], shingles[is_common]))[
                        :prefix_length
                    ]
                    ^ salt
                ).view(np.int64)
            )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*DOC_KEY_COLUMNS, "size")},
                "buckets": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )


def _find_block_candidates(rows: Iterator[tuple], percent: int) -> Iterator[tuple]:
    """Yield the members of each block that belong to at least one candidate pair."""
    for _, block in groupby(rows, itemgetter(0)):
        block = list(block)
        is_candidate = np.zeros(len(block), bool)
        for index, candidate_indices in find_candidate_pairs(
            [BlockMember(*row[1:4]) for row in block], percent
        ):
            is_candidate[index] = is_candidate[candidate_indices] = True
        yield from compress(block, is_candidate)


def _find_spanning_edges(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield spanning edges by running union-find per block, skipping candidate pairs that are already connected."""
    for _, block in groupby(rows, itemgetter(0)):
        _, *member_columns, components, texts = zip(*block, strict=True)
        labels = np.array(components)
        shingle_sets = encode_shingles(texts, similarity.shingle_words)
        for index, candidate_indices in find_candidate_pairs(
            list(map(BlockMember, *member_columns)), similarity.percent
        ):
            for other_index in candidate_indices[
                labels[candidate_indices] != labels[index]
            ]:
                low, high = sorted(labels[[index, other_index]].tolist())
                if low < high and similarity.links(
                    shingle_sets[index], shingle_sets[other_index]
                ):
                    labels[labels == high] = low
                    yield high, low
            if (labels == labels[0]).all():
                break


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join materialised rows to their documents' ``data``. A Bloom filter keeps most other texts out of the shuffle."""
    return join_on_doc_key(
        apply_bloom_filter(texts, project(df, *DOC_KEY_COLUMNS)), df, "inner"
    )


def _build_neighbourhoods(
    documents: DataFrame,
    similarity: SimilarityConfig,
    tables: _IntermediateTables,
    most_shared: str,
) -> DataFrame:
    """Assign materialised documents to the ``pivot`` of each of their ``buckets`` that could contain a match.

    ``most_shared`` is an upper bound on the overlap of a pair that first collides in the bucket at index ``place``.
    This bounds the size of a match, which prunes members that are too small or too large for the rest of the bucket.
    """
    members = project(
        documents, *DOC_KEY_COLUMNS, "size", "posexplode(buckets) AS (place, bucket)"
    )
    max_match_size = (
        f"({most_shared}) * {100 + similarity.percent} div {similarity.percent} - size"
    )
    members = project(
        members, *DOC_KEY_COLUMNS, "size", "bucket", partner_limit=max_match_size
    )
    bucket_stats = aggregate(
        members,
        ["bucket"],
        pivot="min(_id)",
        latest="max(_id)",
        smallest="min(size)",
        loosest="max(partner_limit)",
    )
    shared_buckets = tables.store(bucket_stats.filter("pivot < latest"))
    assignments = lookup(
        apply_bloom_filter(members, shared_buckets.select("bucket")),
        shared_buckets,
        ["bucket"],
        "inner",
    )
    return project(
        assignments.filter("smallest <= partner_limit AND size <= loosest"),
        "pivot",
        *DOC_KEY_COLUMNS,
        "size",
    )


def _find_oversized_neighbourhoods(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the neighbourhoods that need more than one block, with their number of ``blocks``."""
    block_counts = aggregate(
        members, ["pivot"], blocks=similarity.blocks_for("count(*)", "sum(size)")
    )
    return block_counts.filter("blocks > 1")


def _regroup_by_prefix(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tables: _IntermediateTables,
) -> DataFrame:
    """Regroup the members of oversized neighbourhoods using the prefix filter."""
    members = tables.store(members)
    sample = top_n_per_key(
        members,
        ["pivot"],
        ["xxhash64(_id, pivot)", *DOC_KEY_COLUMNS],
        _ORDERING_SAMPLE_SIZE,
        "place",
    )
    sample = aggregate(
        _join_texts(tables.store(sample), texts), ["pivot"], texts="collect_list(data)"
    )
    find_common = partial(_find_common_shingles, similarity=similarity)
    common_shingles = tables.store(
        map_partition_rows(
            sample.coalesce(tables.files), find_common, "pivot long, common binary"
        )
    )
    prefixes = lookup(
        tables.packed(_join_texts(members, texts)), common_shingles, ["pivot"], "inner"
    ).mapInArrow(
        partial(_compute_prefixes, similarity=similarity),
        "_id long, _variant long, size long, buckets array<long>",
    )
    return _build_neighbourhoods(
        tables.scratch.store(prefixes), similarity, tables, most_shared="size - place"
    )


def _assign_initial_blocks(
    members: DataFrame, sketches: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Return each membership with its document's earlier pivots (``met``) and its assigned blocks (``dealt``)."""
    pivots = aggregate(
        members, DOC_KEY_COLUMNS, pivots="sort_array(collect_set(pivot))"
    )
    parities = apply_bloom_filter(
        project(sketches, *DOC_KEY_COLUMNS, "size", "parity"),
        project(members, *DOC_KEY_COLUMNS),
    ).dropDuplicates(DOC_KEY_COLUMNS)
    memberships = project(
        parities.join(pivots.hint("shuffle_hash"), DOC_KEY_COLUMNS),
        "*",
        "posexplode(pivots) AS (earlier, pivot)",
    )
    block_expr = "xxhash64(pivot, deal, pmod(xxhash64(_id, _variant, pivot, deal), coalesce(blocks, 1)))"
    return project(
        lookup(
            add_or_replace_columns(memberships, pivots="slice(pivots, 1, earlier)"),
            oversized,
            ["pivot"],
        ),
        *(*DOC_KEY_COLUMNS, "size", "parity", "pivot", "blocks"),
        met="pivots",
        dealt=f"transform(sequence(1, if(blocks > 1, 2, 1)), deal -> {block_expr})",
    )


def _build_cross_component_blocks(
    families: DataFrame, similarity: SimilarityConfig, tables: _IntermediateTables
) -> DataFrame:
    """Build blocks that pair each member outside a neighbourhood's largest ``component`` with every other member once.

    Members are hash-partitioned into shards (``side``), with those outside the largest component (``is_stray``)
    in the lowest-numbered shards. Each block pairs one of those shards with itself or a later shard.
    """
    component_stats = aggregate(
        families, ["pivot", "component"], members="count(*)", size="sum(size)"
    )
    totals = aggregate(
        component_stats,
        ["pivot"],
        main="max(struct(members, size, component))",
        everyone="sum(members)",
        total="sum(size)",
    )
    num_outlier_shards = similarity.blocks_for(
        "everyone - main.members", "total - main.size"
    )
    num_main_shards = similarity.blocks_for("main.members", "main.size")
    shard_counts = project(
        totals,
        "pivot",
        main_component="main.component",
        stray_sides=num_outlier_shards,
        main_sides=num_main_shards,
    )
    families = add_columns(
        lookup(
            families,
            tables.store(shard_counts.filter("stray_sides > 0")),
            ["pivot"],
            "inner",
        ),
        is_stray="component <> main_component",
        draw="xxhash64(_id, _variant)",
        side="if(is_stray, pmod(draw, stray_sides), stray_sides + pmod(draw, main_sides))",
    )
    replicated = add_columns(
        families,
        other="explode(sequence(0, stray_sides + if(is_stray, main_sides, 0) - 1))",
    )
    return add_or_replace_columns(
        replicated,
        block="xxhash64('sides', pivot, least(side, other), greatest(side, other))",
        met="concat(met, dealt, if(side = other, array(), array(xxhash64('side', side))))",
    )


def _filter_candidates(
    members: DataFrame, similarity: SimilarityConfig, tables: _IntermediateTables
) -> DataFrame:
    """Keep members with a candidate match in their ``block``, ignoring pairs handled elsewhere or already connected."""
    members = project(
        add_or_replace_columns(
            members, met="array_append(met, xxhash64('component', component))"
        ),
        *_BLOCK_MEMBER_COLUMNS,
        *DOC_KEY_COLUMNS,
    )
    find_candidates = partial(_find_block_candidates, percent=similarity.percent)
    schema = ", ".join(map(" ".join, members.dtypes))
    return tables.store_packed(
        map_partition_rows(
            repartition_and_sort(members, ["block"], ["size"]), find_candidates, schema
        )
    )


def _verified(
    shortlist: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates within each ``block`` and return edges between the ``component`` labels of similar members."""
    members = project(_join_texts(shortlist, texts), *_BLOCK_MEMBER_COLUMNS, "data")
    members = repartition_and_sort(members, ["block"], ["size", "component"])
    return map_partition_rows(
        members,
        partial(_find_spanning_edges, similarity=similarity),
        "high long, low long",
    )


def _roots(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    tables: _IntermediateTables,
) -> DataFrame:
    """Map each linked document (``node``) to the smallest id in its component (``root``), omitting the roots."""
    duplicate_groups = aggregate(
        sketches, ["digest"], low="min(_id)", latest="max(_id)"
    ).filter("low < latest")
    duplicate_edges = project(
        lookup(sketches, duplicate_groups, ["digest"], "inner").filter("_id > low"),
        "low",
        high="_id",
    )
    distinct_sketches = tables.store(
        project(
            first_per_key(sketches, ["digest"], DOC_KEY_COLUMNS),
            *DOC_KEY_COLUMNS,
            "size",
            "buckets",
        )
    )
    members = tables.store(
        _build_neighbourhoods(
            distinct_sketches, similarity, tables, most_shared="size"
        ).distinct()
    )
    texts, oversized = run_concurrently(
        texts.sparkSession,
        lambda: tables.store(
            apply_bloom_filter(texts, project(members, *DOC_KEY_COLUMNS)).distinct()
        ),
        partial(tables.store, _find_oversized_neighbourhoods(members, similarity)),
    )

    if not oversized.isEmpty():
        regrouped = _regroup_by_prefix(
            lookup(members, oversized, ["pivot"], "left_semi"),
            texts,
            similarity,
            tables,
        )
        members = tables.store(
            union(
                [lookup(members, oversized, ["pivot"], "left_anti"), regrouped]
            ).distinct()
        )
        oversized = tables.store(_find_oversized_neighbourhoods(members, similarity))
    members = _assign_initial_blocks(members, sketches, oversized)
    blocks = project(
        members, "*", "posexplode(dealt) AS (earlier, block)", component="_id"
    )
    candidates = _filter_candidates(
        add_or_replace_columns(blocks, met="concat(met, slice(dealt, 1, earlier))"),
        similarity,
        tables,
    )
    roots = connected_components(
        union([_verified(candidates, texts, similarity), duplicate_edges]).distinct(),
        tables.store,
    )
    if oversized.isEmpty():
        return roots

    oversized_members = lookup(
        members.filter("blocks > 1"), project(roots, "root", _id="node"), ["_id"]
    )
    oversized_members = tables.store_packed(
        add_columns(oversized_members, component="coalesce(root, _id)")
    )
    candidates = _filter_candidates(
        _build_cross_component_blocks(oversized_members, similarity, tables),
        similarity,
        tables,
    )
    edges = tables.store_packed(_verified(candidates, texts, similarity))
    if edges.isEmpty():
        return roots
    return connected_components(
        union([edges, project(roots, high="node", low="root")]), tables.store
    )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find the connected components of documents with similar ``text``.

    Words are split on ASCII whitespace, and A-Z is lower-cased. Documents with identical shingle sets are
    linked by digest and deduplicated before bucketing; all other links are verified on the full sets.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the component), ``kept`` (whether the row has
    that id) and ``is_repeated`` (whether another row has the same id and text).

    A null or wordless text has no shingles and is never linked; texts are never truncated.
    Rows with the same id form one node, so they share a component. A row with a null id is
    never linked, has a null component and is kept. Empty input returns no rows. Other columns
    are preserved unless their names collide with a result column.
    """
    table = PassthroughTable(documents, "doc_id", "text")
    keyed_df = keyed(table.rows)
    texts = project(keyed_df, *DOC_KEY_COLUMNS, data=TEXT_BYTES)
    with ScratchDirectory(documents.sparkSession) as scratch:
        schema = "_id long, _variant long, size long, digest binary, parity binary, buckets array<long>"
        sketches = scratch.store(
            texts.mapInArrow(partial(_compute_sketches, similarity=similarity), schema)
        )
        tables = _IntermediateTables(scratch, sketches)
        roots = _roots(
            texts, sketches.filter(f"size > 0 AND _id < {NULL_ID}"), similarity, tables
        )
        doc_stats = aggregate(sketches, [*DOC_KEY_COLUMNS, "size"], n_rows="count(*)")
        components = materialize_parquet(
            lookup(doc_stats, project(roots, "root", _id="node"), ["_id"]).coalesce(
                tables.files
            )
        )
    return table.result(
        join_on_doc_key(keyed_df, components),
        n_shingles="size",
        component_id="coalesce(root, doc_id)",
        kept="root IS NULL",
        is_repeated="n_rows > 1",
    )
