"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex rules generate overlapping candidate spans (``pii_candidates``). A span that matches a strict format and passes
validation (``is_proven``) is always accepted. Boosted trees score the rest on format and context, and a span is
accepted if its calibrated probability meets the threshold for its kind. Only training, on a bounded sample, runs in
Python; candidate generation, scoring and redaction use Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    desc,
    exists,
    flatten,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tamis.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    select_keyed_texts,
    materialize,
    text_hash,
    downsample_by_hash,
)
from tamis.llm.pii_candidates import PII_KINDS, find_candidates
from tamis.llm.pii_examples import generate_synthetic_examples, sample_passages
from tamis.llm.span_fitting import (
    N_FOLDS,
    AccuracyMetrics,
    LabelledSample,
    SpanModel,
    cross_validate,
    fit_span_model,
)
from tamis.llm.spans import redact, collect_spans_by_document


@dataclass(frozen=True)
class TrainingConfig:
    """Training data and target precision for the span model.

    ``annotated`` has the columns ``doc_id``, ``text`` and ``spans`` (``kind``, ``start``, ``end``). It defaults to
    synthetic values embedded in up to ``max_passages`` passages sampled from the corpus. The corpus also contributes
    candidates that end at the same offset as a validated span, which determines their label. At most ``max_examples``
    candidates are taken from each of the two sources.

    The threshold for each kind is tuned to reach ``precision`` on held-out candidates. Texts are assigned to folds by
    hash, or by an optional ``fold`` column, which keeps texts of the same format or site together.
    """

    annotated: DataFrame | None = None
    max_examples: int = 10_000
    precision: float = 0.98
    max_passages: int = 400


def train_span_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SpanModel:
    """Train the model that ``find_personal_data`` would fit to ``docs``, so that it can be reused on other tables."""
    return _fit_from_candidates(
        docs, materialize(find_candidates(select_keyed_texts(docs))), config
    )


def evaluate_span_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> dict[str, AccuracyMetrics]:
    """Estimate the per-kind precision and recall of ``train_span_model`` on unseen formats by cross-validation."""
    sample = _build_training_sample(
        docs, materialize(find_candidates(select_keyed_texts(docs))), config
    )
    return cross_validate(sample, config.precision)


def find_personal_data(
    docs: DataFrame, model: SpanModel | TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``, with spans in ``PII_KINDS`` order, then by ``start``.

    Each span has ``kind``, ``start``, ``end``, ``is_proven`` and the model's ``probability``. Validated spans of
    different kinds may overlap. A predicted span is dropped if another span contains it. ``model`` is either a trained
    model or a config for training one on ``docs``.

    Null or empty text has no spans, and long texts are not truncated. Ids may be null or duplicated: each row gets
    the spans of its own text. Other columns are ignored, and empty input returns no rows.
    """
    return collect_spans_by_document(
        docs, personal_spans(docs, model), ["kind_number", "start"]
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel | TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder such as ``[EMAIL]``, keeping all rows and columns."""
    return redact(docs, personal_spans(docs, model))


def personal_spans(
    docs: DataFrame, model: SpanModel | TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the spans of ``find_personal_data`` as one row per span, the format that ``spans.redact`` expects."""
    candidates = materialize(find_candidates(select_keyed_texts(docs)))
    if isinstance(model, TrainingConfig):
        model = _fit_from_candidates(docs, candidates, model)
    kind = col("kind")
    is_proven = col("is_proven")
    span_window = Window.partitionBy(*DOC_KEY).orderBy(
        "start", desc("end"), ~is_proven, desc("probability"), kind
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn("probability", model.probability(col("features")))
        .filter(is_proven | (col("probability") >= model.threshold(kind)))
        .withColumn("is_new", col("end") > coalesce(max_previous_end, lit(0)))
        .filter(is_proven | col("is_new"))
        .withColumn("kind_number", array_position(lit(list(PII_KINDS)), kind))
        .select(
            *DOC_KEY, "kind_number", "kind", "start", "end", "is_proven", "probability"
        )
    )


def _fit_from_candidates(
    docs: DataFrame, candidates: DataFrame, config: TrainingConfig
) -> SpanModel:
    return fit_span_model(
        _build_training_sample(docs, candidates, config), config.precision
    )


def _build_training_sample(
    docs: DataFrame, candidates: DataFrame, config: TrainingConfig
) -> LabelledSample:
    """Sample labelled examples from the annotated texts and ``candidates``, the ``find_candidates`` output for ``docs``."""
    annotated = config.annotated
    if annotated is None:
        annotated = generate_synthetic_examples(
            docs.sparkSession, sample_passages(docs, config.max_passages)
        )
    annotated = materialize(annotated)
    sample_hash = xxhash64("doc_id", lit(1))
    n_validated = candidates.filter("is_proven").count()
    labelled_dfs = (
        _label_from_annotations(
            downsample_by_hash(
                annotated, sample_hash, annotated.count(), config.max_examples
            )
        ),
        _label_from_validated_spans(
            downsample_by_hash(
                candidates, sample_hash, n_validated, config.max_examples
            )
        ),
    )
    shuffled_dfs = (
        df.orderBy(xxhash64(*DOC_KEY, "start", "features")) for df in labelled_dfs
    )
    rows = [
        row
        for df in shuffled_dfs
        for row in df.limit(config.max_examples)
        .select(*LabelledSample._fields)
        .collect()
    ]
    if not rows:
        raise ValueError(
            "The annotated texts hold nothing that could be personal data."
        )
    return LabelledSample(*(np.array(column) for column in zip(*rows)))


def _document_fold() -> Column:
    return pmod(xxhash64(*DOC_KEY), N_FOLDS)


def _label_from_annotations(annotated: DataFrame) -> DataFrame:
    """Label a candidate as positive if its kind, start and end match an annotated span."""
    fold = (
        pmod("fold", N_FOLDS) if "fold" in annotated.columns else lit(None).cast("int")
    )
    annotations_df = annotated.groupBy(
        col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_hash")
    ).agg(flatten(collect_set("spans")).alias("spans"), F.min(fold).alias("fold"))

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    label = coalesce(exists("spans", matches_candidate), lit(False)).cast("int")
    candidates = join_on_doc_key(
        find_candidates(select_keyed_texts(annotated)), annotations_df
    )
    return candidates.withColumns(
        {"label": label, "fold": coalesce("fold", _document_fold())}
    )


def _label_from_validated_spans(candidates: DataFrame) -> DataFrame:
    """Keep candidates that end where a validated span ends, labelled positive if the kind and start also match."""
    span_key = struct("kind", "start")
    validated_keys = collect_set(when(col("is_proven"), span_key)).over(
        Window.partitionBy(*DOC_KEY, "end")
    )
    matched_df = candidates.withColumn("proven", validated_keys).filter(
        size("proven") > 0
    )
    return matched_df.withColumns(
        {
            "label": array_contains("proven", span_key).cast("int"),
            "fold": _document_fold(),
        }
    )
