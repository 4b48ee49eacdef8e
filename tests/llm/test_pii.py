"""All addresses and numbers in this file are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tamis.llm.boosting import (
    fit_calibration,
    fit_trees,
    sigmoid,
    threshold_for_precision,
)
from tamis.llm.pii import (
    TrainingConfig,
    find_personal_data,
    evaluate_span_model,
    redact_personal_data,
)
from tamis.llm.pii_examples import generate_synthetic_examples, sample_passages
from tamis.llm.span_fitting import N_FOLDS, LabelledSample, cross_validate
from tests.llm.brute_force import base_personal_data
from tests.llm.corpora import documents, edge_case_rows, rows_with_bad_ids
from tests.support import assert_same_rows, create_df, plan_of, to_tuples


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 40, (1500, 4))
    labels = ((features[:, 0] > 12) ^ (features[:, 2] > 25)).astype(int)

    trees = fit_trees(features[:1200], labels[:1200], n_trees=20, depth=3)

    held_out_df = create_df(
        spark, "features array<int>", [(row,) for row in features[1200:].tolist()]
    )
    margins = [
        margin
        for (margin,) in to_tuples(held_out_df.select(trees.margin(col("features"))))
    ]
    assert margins == pytest.approx(trees.margins(features[1200:]))
    assert np.array_equal(np.array(margins) > 0, labels[1200:])


def test_calibration_corrects_overconfidence_and_threshold_meets_target_precision():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(log_odds)).astype(int)

    threshold = threshold_for_precision(sigmoid(log_odds), labels, 0.9)

    assert fit_calibration(4 * log_odds + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )
    assert (
        labels[sigmoid(log_odds) >= threshold].mean()
        >= 0.9
        > labels[sigmoid(log_odds) >= threshold - 0.01].mean()
    )


def test_validated_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "4111 1111-1111 1111",
        "+1 (555) ",
        "010.2",
        ".255.0",
        ".256",
        "a@b.c",
        "_",
        "@",
        *"- é0",
        "42",
    ]
    texts = [
        "😀 a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 300.1.1.1.1 0000000000001.2.3.4 99999999999.1.1.1",
        "+1 (202) 555-0100 4111111111111111, 4111111111111112 +123456789 +12345678",
        *(
            "7" * 200_000,
            "1." * 100_000,
            "a@" + "b." * 100_000,
            "+1" + " " * 100_000,
            "x at y dot " * 5000,
        ),
        "é jo@example.org " * 3000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(150)),
    ]
    rows = [
        *edge_case_rows(),
        *rows_with_bad_ids(),
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[1]),
    ]

    result = find_personal_data(
        documents(spark, rows), TrainingConfig(max_examples=1000)
    )

    validated_spans = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["is_proven"]
            ],
        )
        for doc_id, spans in to_tuples(result)
    ]
    assert_same_rows(
        validated_spans, [(doc_id, base_personal_data(text)) for doc_id, text in rows]
    )
    assert not re.search("Python|Pandas|Arrow", plan_of(result))


def test_model_redacts_informal_formats_and_ignores_hard_negatives(spark):
    pii_cases = {
        "😀 Write to jo.doe@example.org, 192.0.2.7 or 4111 1111 1111 1111.": "😀 Write to [EMAIL], [IP] or [CARD].",
        "You can call me on (202) 555-0143 tonight": "You can call me on [PHONE] tonight",
        "Mon portable est le 06 39 98 12 34.": "Mon portable est le [PHONE].",
        "ask jdoe [at] example [dot] org first": "ask [EMAIL] first",
        "I am jane dot doe at example dot org, thanks": "I am [EMAIL], thanks",
        "try a (dot) b (dot) lee (at) mail (dot) example (dot) net": "try [EMAIL]",
        "Rufen Sie 030/5550123 an": "Rufen Sie [PHONE] an",
        "Tel. 555 0143 after six": "Tel. [PHONE] after six",
        "seen from 2001:db8:85a3::8a2e:370 today": "seen from [IP] today",
        "my card number 4929123456781234 was declined": "my card number [CARD] was declined",
        "so +1 (202) 555-0100 4111111111111111 then": "so [PHONE] [CARD] then",
        "é😀 word " * 400
        + "jo@example.org\n" * 300: "é😀 word " * 400
        + "[EMAIL]\n" * 300,
    }
    clean_texts = [
        "Released on 2024-03-17 at 14:05:59 as version 10.0.19041.1237.",
        "Your order number 4929123456781234 weighs 1 250 000 kg.",
        "ISBN 978-3-1614-8410-0 covers 1914-1918; pi is 3.14159265.",
        "Read more at example.com or look at figure.three",
        "Up +12.5 to +1 234 points, as in table 300.412.7.999 and 10.0.0.256 too",
        "They counted 4111 1111 1111 1112 and then 4111111111111112 grains",
        "Coordinates 48.8566 2.3522",
        "See RFC 822 2822 5322",
        "Sizes 320 480 1024",
        "01 02 03 04 05",
        "Buses leave at 05 20 35 50 past the hour",
        "The rounds ended 71 68 74 70 for her",
        "Ports 443 993 8080 are open, load 0.42 1.07 0.98",
        "",
        None,
    ]
    expected = pii_cases | dict(zip(clean_texts, clean_texts))
    rows = [(doc_id, text, len(text or "")) for doc_id, text in enumerate(expected)]
    docs = documents(spark, rows, "doc_id bigint, text string, n_chars bigint")

    redacted_df = redact_personal_data(docs)

    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [
            (doc_id, text, len(text or ""))
            for doc_id, text in enumerate(expected.values())
        ],
    )


def test_annotated_examples_replace_synthetic_training_data(spark):
    def make_example(seed):
        number = f"{7 + seed % 2}{random.Random(seed).randrange(10**6, 10**7)}"
        return (
            seed,
            f"it is {number} now",
            [{"kind": "phone", "start": 6, "end": 14}] if seed % 2 else [],
        )

    schema = "doc_id bigint, text string, spans array<struct<kind: string, start: int, end: int>>"
    config = TrainingConfig(create_df(spark, schema, map(make_example, range(200))))

    redacted_df = redact_personal_data(
        documents(spark, [(1, "try 81234567"), (2, "try 71234567")]), config
    )

    assert_same_rows(redacted_df.select("text"), [("try [PHONE]",), ("try 71234567",)])


def test_held_out_formats_meet_precision_and_recall_targets(spark, sample_tables):
    metrics = evaluate_span_model(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )

    assert all(
        metric.n_right > 100 and metric.precision >= 0.95 and metric.recall >= 0.7
        for metric in metrics.values()
    )


def test_cross_validation_grouped_by_format_does_not_reward_memorization():
    rng = np.random.default_rng(0)
    formats = rng.integers(0, 40, 4000)
    labels = rng.integers(0, 2, 40)[formats]
    kinds = np.full(4000, "phone")
    sample = LabelledSample(
        formats[:, None], labels, kinds, np.zeros(4000, bool), formats % N_FOLDS
    )

    by_format = cross_validate(sample, 0.98)["phone"]
    by_row = cross_validate(sample._replace(fold=rng.integers(0, N_FOLDS, 4000)), 0.98)[
        "phone"
    ]

    assert by_row.precision == by_row.recall == 1
    assert by_format.precision * by_format.recall < 0.5


def test_synthetic_examples_use_corpus_passages_without_leakage_across_folds(spark):
    rows = enumerate(
        f"12 jo@example.org plain{letter} words of one text here" for letter in "qrstuv"
    )

    passages = sample_passages(
        documents(spark, [*rows, (None, None), (7, "jo at example dot org is it")]), 5
    )
    examples = generate_synthetic_examples(spark, passages, 400)

    passage_folds = examples.select(
        explode(regexp_extract_all("text", lit("plain. words of one text "), 0)), "fold"
    )
    assert len(passages) == 5
    assert sorted(
        passage for passage, _ in to_tuples(passage_folds.distinct())
    ) == sorted(passages)
