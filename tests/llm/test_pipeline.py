from pyspark.sql.functions import col, when

import corpus_pipeline
from tamis.llm.corpus import materialize
from tamis.sources.tables import read_table
from tests.llm.brute_force import base_personal_data, base_secrets
from tests.llm.corpora import documents, edited, edge_case_rows, random_text
from tests.support import create_df, to_tuples


def test_each_stage_removes_only_the_expected_data(spark, tmp_path):
    # The email address and password are fake.
    benchmark_text = random_text("item", 30)
    sensitive_text = "jo@example.org password = hunter2hunter2"
    rows = [
        (1, random_text(1, 300)),
        (2, edited(random_text(1, 300), 0, 2)),
        (3, "buy now " * 80),
        (4, f"{random_text(4, 90)} {benchmark_text}"),
        (5, f"{random_text(5, 90)} {sensitive_text}"),
        (None, random_text(6, 90)),
    ]
    create_df(
        spark, "item_id bigint, text string", [(1, benchmark_text)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, rows + edge_case_rows()).withColumn(
        "source", when(col("doc_id") == 1006, "book")
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs[name] = sorted(to_tuples(docs.select("doc_id", "text")), key=str)
        assert name == "mixing" or docs.dtypes == input_dtypes

    def get_doc_ids(stage_name):
        return sorted((doc_id for doc_id, _ in stage_outputs[stage_name]), key=str)

    clean_ids = [1, 5, None, 1005, 1006, -(2**63), 2**63 - 1]
    assert get_doc_ids("quality_rules") == sorted([*clean_ids, 2, 4, 1005], key=str)
    assert get_doc_ids("near_duplicates") == sorted([*clean_ids, 4], key=str)
    assert get_doc_ids("decontamination") == sorted(clean_ids, key=str)
    redacted = [
        (doc_id, text.replace(sensitive_text, "[EMAIL] [ASSIGN]"))
        for doc_id, text in stage_outputs["decontamination"]
    ]
    assert stage_outputs["personal_data"] == redacted
    assert get_doc_ids("mixing") == sorted(
        [*clean_ids, *(doc_id for doc_id in clean_ids if doc_id != 1006)], key=str
    )


def test_redaction_removes_all_secrets_and_validated_pii_from_sample(
    spark, sample_tables
):
    docs = read_table(spark, sample_tables, "documents")

    def count_sensitive_docs(df):
        return sum(
            bool(base_secrets(text) or base_personal_data(text))
            for (text,) in to_tuples(df.select("text"))
        )

    assert (
        count_sensitive_docs(docs) > 20
        and count_sensitive_docs(
            corpus_pipeline.redact_private_data(spark, docs, sample_tables)
        )
        == 0
    )


def test_empty_corpus_returns_empty_mix(spark, empty_corpus):
    mix_df = corpus_pipeline.run(spark, empty_corpus)

    assert mix_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "position",
    ]
    assert mix_df.isEmpty()
