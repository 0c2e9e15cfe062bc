"""Corpus pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes the Spark session, the full output of the previous stage, and the input directory, which
also contains ``labels`` and ``benchmark``. Every stage processes texts of any length without truncation and
returns an empty table for empty input. All stages except the last preserve the input columns, whatever their
names; the last stage ignores extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import add_or_replace_columns, add_columns, first_per_key, union
from leadmill.llm.decontamination import find_benchmark_leaks
from leadmill.llm.near_dedup import SimilarityConfig, group_near_duplicates
from leadmill.llm.packing import pack_documents
from leadmill.llm.quality import fit_log_ratios, evaluate_quality
from leadmill.llm.rows import PassthroughTable
from leadmill.llm.scratch import (
    ScratchDirectory,
    materialize_parquet,
    temporary_results,
)
from leadmill.llm.suffix_dedup import remove_repeated_bytes
from leadmill.llm.tables import (
    read_documents,
    read_table,
    read_trusted_ids,
    resolve_tokenizer_path,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A score equal to the threshold passes. IDs do not affect the result, and duplicate rows get the same outcome.
    """
    table = PassthroughTable(docs, "doc_id", "text")
    weights = fit_log_ratios(table.rows, read_trusted_ids(spark, sf_dir))
    return table.result(evaluate_quality(table.rows, weights).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group (80% similarity of 5-word shingles).

    Rows with the same ID and text are deduplicated to one. Rows with a null ID or no words are not grouped.
    """
    table = PassthroughTable(docs, "doc_id", "text")
    retained_df = group_near_duplicates(
        table.rows, SimilarityConfig(shingle_words=5, percent=80)
    ).filter("kept")
    duplicates_df = add_columns(
        retained_df.filter("is_repeated"), others="to_json(struct(* EXCEPT (text)))"
    )
    deduplicated_df = first_per_key(duplicates_df, ["doc_id", "text"], ["others"])
    return table.result(union([retained_df.filter("NOT is_repeated"), deduplicated_df]))


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring from the texts and update ``n_chars`` if present.

    Documents whose entire text is removed are dropped. Documents with nothing removed, including those with
    null text, are unchanged. Duplicate rows count as repeats of each other's text, regardless of their IDs.
    """
    table = PassthroughTable(docs, "doc_id", "text", "n_chars")
    deduplicated_df = remove_repeated_bytes(table.rows, min_bytes=200).filter(
        "n_removed = 0 OR kept_text <> ''"
    )
    new_values = {"text": "kept_text", "n_chars": "length(kept_text)"}
    updates = {
        name: f"if(n_removed > 0, {expr}, {name})"
        for name, expr in new_values.items()
        if name in docs.columns
    }
    return table.result(add_or_replace_columns(deduplicated_df, **updates))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are always kept.

    IDs may be null or duplicated, and duplicate rows get the same outcome.
    """
    table = PassthroughTable(docs, "doc_id", "text")
    flagged_df = find_benchmark_leaks(
        table.rows, read_table(spark, sf_dir, "benchmark")
    )
    return table.result(flagged_df.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences of at most 2048 tokens, with the token IDs in each output row.

    A null or empty text yields one sequence containing only the end token. Every row is packed, even if its ID
    is null or duplicated.
    """
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1, max_length=2048
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_bytes),
    ("benchmark_decontamination", drop_contaminated),
    ("sequence_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet, and return the final table.

    The final table is written to ``output_dir``, which defaults to the cluster's shared directory.
    """
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchDirectory(spark) as scratch:
        for _, stage in cleaning_stages:
            with temporary_results(spark):
                docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_parquet(packing_stage(spark, docs, sf_dir), output_dir)
