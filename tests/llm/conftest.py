"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor


@pytest.fixture(autouse=True)
def few_partitions(setting):
    """Reduce shuffle partitions, since these jobs have many small stages dominated by task startup overhead."""
    setting("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def empty_corpus(sample_tables, tmp_path_factory):
    """Return a directory of empty Parquet tables with the corpus schemas."""
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "benchmark", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def sentence_piece():
    """Return a SentencePiece processor loaded with the tokenizer model used in the tests."""
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
