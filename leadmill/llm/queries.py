"""Queries that run each corpus operator on a full table from an input directory and return compact results.

Texts, payloads and token ids are summarised as lengths and checksums. Call the operators directly for the full values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import project
from leadmill.llm.alignment import align_tokenizers, score_links
from leadmill.llm.decontamination import find_benchmark_leaks
from leadmill.llm.licenses import scan_licenses
from leadmill.llm.lm_scoring import PieceModel, adapt_model, score_documents
from leadmill.llm.near_dedup import SimilarityConfig, group_near_duplicates
from leadmill.llm.packing import pack_documents
from leadmill.llm.quality import fit_log_ratios, evaluate_quality
from leadmill.llm.scratch import new_scratch_path
from leadmill.llm.site_templates import extract_main_text
from leadmill.llm.substring_dedup import remove_earlier_passages
from leadmill.llm.suffix_dedup import remove_repeated_bytes
from leadmill.llm.tables import (
    read_documents,
    read_pages,
    read_table,
    read_trusted_ids,
    resolve_tokenizer_path,
)
from leadmill.llm.token_shards import write_token_shards
from leadmill.llm.warc import resolve_revisits, read_archives, write_archives
from leadmill.llm.word_counts import add_baseline_scores, count_words

# Hold out 10% of the documents from training, plus any document with a null id.
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 10 = 0, true)"


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and return per-document removal statistics."""
    deduped_df = remove_repeated_bytes(read_documents(spark, input_dir), min_bytes=200)
    return project(
        deduped_df,
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        kept_sha256="sha2(kept_bytes, 256)",
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes, and their most restrictive terms."""
    return project(
        scan_licenses(read_documents(spark, input_dir)),
        "doc_id",
        "license",
        "dice",
        "licenses",
        "terms",
    )


def benchmark_decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    flagged_df = find_benchmark_leaks(
        read_documents(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )
    return project(
        flagged_df,
        "doc_id",
        "contaminated",
        "matched_tokens",
        "reparameterised",
        "item_ids",
    )


def minhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates, at 85% similarity of 3-word shingles."""
    components_df = group_near_duplicates(
        read_documents(spark, input_dir), SimilarityConfig(shingle_words=3, percent=85)
    )
    return project(components_df, "doc_id", "n_shingles", "component_id", "kept")


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove every 50-word sequence found in an earlier document and return per-document removal statistics."""
    deduped_df = remove_earlier_passages(read_documents(spark, input_dir), min_words=50)
    return project(
        deduped_df, "doc_id", "n_words", "n_removed", kept_sha256="sha2(kept_text, 256)"
    )


def html_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of each page with the site template removed."""
    extracted_df = extract_main_text(read_pages(spark, input_dir))
    return project(
        extracted_df, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files (to the shared directory by default), read them back and summarise each record."""
    archive_dir = output_dir or new_scratch_path(spark)
    write_archives(read_pages(spark, input_dir), archive_dir)
    payload_exprs = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha2(payload, 256)",
    }
    records_df = resolve_revisits(
        project(
            read_archives(spark, archive_dir), "* EXCEPT (payload)", **payload_exprs
        ),
        *payload_exprs,
    )
    return project(
        records_df, "page_id", *payload_exprs, "record_type", "refers_to", "problem"
    )


def sequence_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of at most 2048 byte-level tokens and return each chunk's position."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks_df = pack_documents(
        read_documents(spark, input_dir), tokenizer_path, end_id=1, max_length=2048
    )
    return project(
        chunks_df,
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch",
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using the documents labelled good as the trusted target."""
    documents_df = read_documents(spark, input_dir).select("doc_id", "text")
    return evaluate_quality(
        documents_df, fit_log_ratios(documents_df, read_trusted_ids(spark, input_dir))
    ).drop("text")


def token_shard_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards (to the shared directory by default), read them back and summarise each document."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    shards = write_token_shards(
        read_documents(spark, input_dir),
        output_dir or new_scratch_path(spark),
        tokenizer_path,
        end_id=2,
    )
    return project(
        shards.documents(), "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)"
    )


def compute_language_model_scores(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, along with a word-count baseline.

    ``vocabulary_score`` weights the pieces by the vocabulary's own scores. ``score`` uses those scores after
    adapting them to the documents that are not ``held_out``.
    """
    documents_df = project(
        read_documents(spark, input_dir), "doc_id", "text", held_out=_IS_HELD_OUT
    )
    word_counts_df = count_words(documents_df.filter("NOT held_out"))
    pretrained_model = PieceModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    scored_df = score_documents(
        documents_df,
        score=adapt_model(pretrained_model, word_counts_df),
        vocabulary_score=pretrained_model,
    )
    metric_columns = (
        "n_tokens n_known train_tokens base_score score vocabulary_score".split()
    )
    return project(
        add_baseline_scores(scored_df, word_counts_df),
        "doc_id",
        "held_out",
        *metric_columns,
    )


def compute_tokenizer_alignment(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    summary_columns = "doc_id n_a n_b n_groups n_links".split()
    aligned_df = align_tokenizers(read_documents(spark, input_dir), *tokenizer_paths)
    scored_df = score_links(
        project(
            aligned_df,
            *summary_columns,
            "links",
            groups_sha256="if(n_groups > 0, sha2(groups, 256), '')",
        )
    )
    return project(scored_df, *summary_columns, "n_best", "count_sum", "groups_sha256")
