from tamis.llm.__main__ import main
from tamis.sources.outputs import read_published
from tests.llm.corpora import random_text
from tests.support import assert_same_rows, create_df


def test_runs_report_and_filter_jobs_on_input_directory(spark, tmp_path):
    rows = [(1, random_text(1, 60)), (2, "too short")]
    create_df(spark, "doc_id bigint, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    for job in ("quality_rules", "drop_low_quality"):
        main([job, "--input", str(tmp_path), "--output", f"{tmp_path}/{job}"])

    assert_same_rows(
        read_published(spark, f"{tmp_path}/quality_rules").select("kept"),
        [(True,), (False,)],
    )
    assert_same_rows(read_published(spark, f"{tmp_path}/drop_low_quality"), rows[:1])
