"""Check that models give the same results after a save/load round trip. All addresses and numbers are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tamis.llm import saved_models
from tamis.llm.byte_network import ByteNetwork
from tamis.llm.language_model import score_texts, train_language_model
from tamis.llm.pii import TrainingConfig, redact_personal_data, train_span_model
from tests.llm.corpora import documents, random_text
from tests.support import assert_same_rows


def test_language_model_round_trip_preserves_frequent_and_rare_tokens(spark, tmp_path):
    docs = documents(
        spark,
        [(seed, random_text(seed, 80, 40)) for seed in range(20)] + [(None, None)],
    )
    model = train_language_model(docs, n_states=2, n_rounds=1, max_frequent=10)

    saved_models.save_language_model(spark, model, str(tmp_path))
    loaded = saved_models.load_language_model(spark, str(tmp_path))

    assert all(str(tmp_path) in path for path in loaded.rare_tokens.inputFiles())
    assert_same_rows(score_texts(docs, loaded), score_texts(docs, model))


def test_quality_classifier_round_trip_preserves_weights_and_rejects_overwrite(
    spark, tmp_path
):
    untrained = ByteNetwork.untrained(0)
    texts = [b"", random_text(1, 300).encode()]
    network = untrained._replace(output=np.full_like(untrained.output, 0.1))

    saved_models.save_quality_classifier(spark, network, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        saved_models.save_quality_classifier(spark, untrained, str(tmp_path))

    loaded = saved_models.load_quality_classifier(spark, str(tmp_path))
    assert np.array_equal(loaded.probabilities(texts), network.probabilities(texts))


def test_loaded_span_model_redacts_new_documents_without_retraining(spark, tmp_path):
    model = train_span_model(
        documents(spark, [(1, "write to jo@example.org")]),
        TrainingConfig(max_examples=3000),
    )
    new_docs = documents(
        spark, [(2, "phone: (202) 555-0143"), (3, "invoice 20240317"), (4, None)]
    )

    saved_models.save_span_model(spark, model, str(tmp_path))
    loaded = saved_models.load_span_model(spark, str(tmp_path))

    assert (loaded.scale, loaded.shift, loaded.thresholds) == (
        model.scale,
        model.shift,
        model.thresholds,
    )
    redacted_df = redact_personal_data(new_docs, loaded).select("doc_id", "text")
    assert_same_rows(
        redacted_df, [(2, "phone: [PHONE]"), (3, "invoice 20240317"), (4, None)]
    )
