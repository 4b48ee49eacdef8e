"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the table directory. Each result is materialized
before the next stage reads it, so losing an executor never requires recomputing more than one stage.

All stages process the full text, pass extra columns through regardless of name, and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.llm.corpus import DOC_KEY, materialize
from tamis.llm.decontamination import drop_contaminated
from tamis.llm.jaccard_join import drop_near_duplicates
from tamis.llm.mixing import mix_documents
from tamis.llm.pii import personal_spans
from tamis.llm.quality_rules import drop_low_quality
from tamis.llm.secret_scan import secret_spans
from tamis.llm.spans import redact
from tamis.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive.

    Null or empty text counts as too short. Rows are evaluated independently, so null ids are allowed and duplicate
    rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Documents with a null id or no words never match and are kept. For duplicate rows, only the first is kept, ordered
    by the remaining columns.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=75)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table.

    Null or empty documents count as clean, and null or empty benchmark items match nothing. Each row is evaluated on
    its own text, regardless of id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders, and update ``n_chars``.

    Both are detected in the original text, and overlapping spans are merged into one placeholder. All rows are kept,
    including null texts, null ids and duplicates.
    """
    pii_df, secrets_df = (
        find_spans(docs).select(*DOC_KEY, "kind", "start", "end")
        for find_spans in (personal_spans, secret_spans)
    )
    return redact(docs, pii_df.union(secrets_df))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix: one row per use of a document, with its ``epoch`` and ``position`` in the mix.

    A null source is treated as its own source, documents with no words are never sampled, and duplicate rows are
    sampled together.
    """
    return mix_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_private_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
