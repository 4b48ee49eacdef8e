"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    text_hash spans start end size count n_words n_tokens signals score kept rule kind block found slot epoch a.b
""".split()


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "tnsrlmkéuo")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows with null and blank texts, unusual characters, extreme ids, a duplicate, and a very long text and word."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "Élan ÉLAN élan vital 😀 \x00 x\x00 x İ y"),
        (-(2**63), random_text("low", 60)),
        (2**63 - 1, random_text("high", 60)),
        (1005, random_text("twice", 70)),
        (1005, random_text("twice", 70)),
        (1006, random_text("long", 120_000)),
        (1007, "z" * 700_000),
    ]


def rows_with_bad_ids():
    """Return rows with null ids, and two different texts that share an id."""
    return [
        (None, random_text("first", 55)),
        (None, None),
        (1008, random_text("one", 52)),
        (1008, random_text("other", 64)),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns whose names may collide with an operator's own."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CLASHING_NAMES})
    )
