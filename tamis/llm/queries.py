"""Queries that run the corpus operators with production settings on a directory of tables.

Large outputs such as texts and span lists are reported as digests so that runs can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from tamis.llm.collocations import mine_collocations
from tamis.llm.corpus import is_in_fold, normalize_whitespace
from tamis.llm.decontamination import benchmark_overlap
from tamis.llm.jaccard_join import jaccard_components
from tamis.llm.language_model import score_texts, train_language_model
from tamis.llm.mixing import MixtureConfig, build_mix_schedule
from tamis.llm.piece_model import load_piece_model
from tamis.llm.pii import find_personal_data
from tamis.llm.pii_candidates import PII_KINDS
from tamis.llm.quality_classifier import train_quality_classifier, with_quality_score
from tamis.llm.quality_rules import quality_report
from tamis.llm.secret_scan import BASE_RULES, scan_secrets
from tamis.llm.sentence_pieces import encode_texts, with_decoded_text
from tamis.llm.substring_dedup import remove_repeats
from tamis.llm.warc import (
    archive_pages,
    parse_page_id,
    read_archives,
    summarize_records,
)
from tamis.runtime import new_scratch_path
from tamis.sources.tables import read_table


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarize each record. Any corrupt record fails the job."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, tables, "pages"), archive_dir)
    records = summarize_records(read_archives(spark, archive_dir))
    return records.filter(
        assert_true(col("error").isNull(), col("error")).isNull()
    ).select(
        parse_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id(col("refers_to")).alias("refers_to"),
    )


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and return each document's word counts and output digest."""
    deduplicated = remove_repeats(read_table(spark, tables, "documents"), min_words=35)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    detections = scan_secrets(read_table(spark, tables, "documents"))
    base = F.filter("spans", lambda span: span["rule"] < len(BASE_RULES))
    return _build_span_report(detections, base, [rule.kind for rule in BASE_RULES])


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained on 90% of the documents."""
    docs = read_table(spark, tables, "documents")
    held_out = is_in_fold(0, 10)
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's length, symbol and repetition signals, and whether it passes the quality rules."""
    return quality_report(read_table(spark, tables, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_passage_words", "longest_repeat"),
    )


def jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 75% Jaccard similarity of 5-word shingles."""
    return jaccard_components(
        read_table(spark, tables, "documents"), shingle_words=5, min_percent=75
    )


def decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's number of words covered by benchmark 13-grams and a digest of the matched item ids."""
    overlap = benchmark_overlap(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, including model predictions, with counts and a digest of the verified spans."""
    detections = find_personal_data(read_table(spark, tables, "documents"))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["is_proven"]), PII_KINDS
    )


def quality_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 25% of the labels from training."""
    docs = read_table(spark, tables, "documents")
    held_out = is_in_fold(2, 4)
    network = train_quality_classifier(
        docs, read_table(spark, tables, "labels").filter(~held_out)
    )
    return with_quality_score(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def temperature_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Sample a training mix of 80% of the words, with near-uniform source weights and at most two epochs per source."""
    return build_mix_schedule(
        read_table(spark, tables, "documents"),
        MixtureConfig(budget_share=0.8, entropy=0.9999, max_epochs=2),
    )


def sentence_piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model = load_piece_model("piece_bpe_32k.model")
    decoded = with_decoded_text(
        encode_texts(read_table(spark, tables, "documents"), model), model
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 2,000 collocations per language that have two to five words and occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its weakest split, and
    ``n`` is the total word count of the language.
    """
    docs = read_table(spark, tables, "documents")
    phrases = mine_collocations(
        docs, min_count=100, max_words=5, absorbed_percent=100, per_language=2000
    )
    column_aliases = {
        "count": "a",
        "first_count": "l",
        "rest_count": "r",
        "language_words": "n",
    }
    return phrases.withColumnsRenamed(column_aliases).select(
        "lang", "rank", "phrase", *column_aliases.values(), "score"
    )


def _build_span_report(
    detections: DataFrame, base: Column, kinds: Sequence[str]
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
