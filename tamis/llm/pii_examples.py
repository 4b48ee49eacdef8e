"""Generate synthetic values embedded in real text, to train the span model when no annotations are available.

In a template, ``#`` is any digit, ``N`` a digit from 2 to 9, ``x`` a hexadecimal digit, ``?`` a letter, ``~`` a
top-level domain, a trailing ``L`` the Luhn check digit and a trailing ``W`` an invalid one. Templates, keywords and
passages are assigned to folds round-robin, so that a model can be evaluated on ones it was not trained on.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from tamis.llm.corpus import select_keyed_texts, downsample_by_hash
from tamis.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    TOP_LEVEL_DOMAINS,
    luhn_remainder,
)
from tamis.llm.span_fitting import N_FOLDS
from tamis.llm.spans import select_by_rule

# Pairs of substitutes for "@" and "." used to hide email addresses from crawlers.
_EMAIL_OBFUSCATIONS = (
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    ("(at)", "."),
    (" (at) ", " (dot) "),
    (" at ", " dot "),
)
_PII_TEMPLATES = {
    "email": tuple(
        f"{dot.join(name)}{at}??????{dot}~"
        for at, dot in (("@", "."), (" @ ", "."), *_EMAIL_OBFUSCATIONS)
        for name in (["???"], ["????", "?????"], ["??????##"], ["?", "????", "???"])
    ),
    "ip": (
        *(
            "1##.1#.#.##",
            "N#.1##.1##.1##",
            "2xxx:xxx:xxxx::xxxx:xxx",
            "fe80::xxxx:xx",
            "2xxx:xxxx::x",
            "fdxx::xxx:x:x",
        ),
        *(
            "2xxx:xxx:x:x:xxxx:xx:xx:xxxx",
            "2xxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx",
            "fdxx:xx:xxx:x:xx:xxxx:x:x",
        ),
    ),
    "card": (
        *(
            "4##############L",
            "5##############L",
            "4### #### #### ###L",
            "5###-####-####-###L",
            "37## ###### ####L",
        ),
        *("4###.####.####.###L", "5###.####.####.###L", "6###.####.####.###L"),
    ),
    "phone": (
        *(
            "+1 (###) N##-####",
            "+1-N##-N##-####",
            "+1 N## N## ####",
            "+44 N# #### ####",
        ),
        *(
            "(N##) N##-####",
            "(N##)N##-####",
            "(N##) N## ####",
            "N##-N##-####",
            "0N#-###-####",
            "N##.N##.####",
        ),
        *(
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "0N-##-##-##-##",
            "0N# ## ## ##",
            "0N# ### ## ##",
            "0N##.##.##.##",
        ),
        *(
            "0N# #### ####",
            "0N## ### ####",
            "0N## ### ###",
            "0N-####-####",
            "(0N) #### ####",
            "(0N#) ### ####",
        ),
        *(
            "0N#/#######",
            "0N##/######",
            "0N## ######",
            "0N### ######",
            "0N# ########",
            "0N-########",
        ),
    ),
}
# Card and phone numbers in these formats count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": tuple(
        separator.join(["N###", "####", "####", "###W"])
        for separator in ("", " ", "-", ".")
    ),
    "phone": (
        *(
            "N#########",
            "N########",
            "0N########",
            "0N#########",
            "N##-####",
            "N## ####",
            "N###-####",
            "N### ####",
        ),
        *("N## N## ####", "N## ### ###", "N## ## ## ##", "N# ## ## ##"),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/2#/20##",
        "0N.0N.20##",
        "0N-1#-19##",
        "20##-0N-2# 1#:3#:4#",
        "1#:2#:5#",
    ),
    *(
        "0N:4#:1#",
        "19##-20##",
        "N#####-N###",
        "N ### ###",
        "N# ### ### ###",
        "N##.###.###",
        "N####.##",
        "0.########",
    ),
    *(
        "N N N N N N N N",
        "978-#-####-####-#",
        "0-###-#####-#",
        "N#######",
        "N#########",
        "N###########",
    ),
    *(
        "N#########N#########",
        "N.#.N###.N##",
        "1#.#.N####",
        "xx:xx:xx:xx:xx:xx",
        "00:xx:xx:xx:xx:xx",
    ),
    *(
        "N####-#######-##",
        "9##.1##.N#.#",
        "1#.3##.#.N##",
        "1##.N#.7##.##",
        "1#.#.#.3##",
        *_AMBIGUOUS_TEMPLATES["card"],
    ),
    *("+N#.#", "+N ###", "+N#-###", "+N# ### ###", "+0.#####"),
    *(
        "?????? at ???????.~",
        "???? at www.??????.~",
        "??? at ????.~",
        "????? at ????.?????",
        "??? at N.##",
    ),
)
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "N": digits[2:],
    "x": digits + "abcdef",
    "?": ascii_lowercase,
}
_SENTENCE_PREFIXES = (
    "",
    "and then ",
    "as we said, ",
    "Thanks.\n",
    "it was (",
    "see: ",
    "so* ",
    "**",
    "| ",
)
_KEYWORD_CONNECTORS = (" ", ": ", " is ", " no. ", " number ", " us on ")
# The numeric suffixes train the model to reject spans that extend into an adjacent number.
_SENTENCE_SUFFIXES = (
    "",
    " and so",
    ".",
    ". So",
    ", or",
    "\nNext",
    ") too",
    "!",
    "**",
    " |",
    " 20240317140559123",
    " 1.250.000",
)
_UNITS = (" EUR", " km", "%", " €", ",50", "ab")
# A passage is five plain words with no candidates or context keywords, either of which would corrupt the labels.
_KEYWORD_PATTERN = "|".join(
    [
        "at",
        "dot",
        *NON_PII_KEYWORDS,
        *(keyword for keywords in CONTEXT_KEYWORDS.values() for keyword in keywords),
    ]
)
_PASSAGE_PATTERN = (
    rf"(?iU)(?<!\S)(?:(?!(?:{_KEYWORD_PATTERN})\b)\p{{L}}{{1,20}}+[,.]? ){{5}}"
)


def sample_passages(docs: DataFrame, max_passages: int) -> list[str]:
    """Extract a short plain-text passage from each of up to ``max_passages`` documents, sampled by hash."""
    sample_hash = xxhash64("doc_id", lit(2))
    sampled_df = select_keyed_texts(
        downsample_by_hash(docs, sample_hash, docs.count(), max_passages)
    )
    passages = (
        sampled_df.select(regexp_substr("text", lit(_PASSAGE_PATTERN)).alias("passage"))
        .dropna()
        .distinct()
    )
    return [
        passage
        for (passage,) in passages.orderBy(xxhash64("passage"))
        .limit(max_passages)
        .collect()
    ]


def _generate_number_list_templates(n_per_type: int = 120) -> list[str]:
    """Generate templates for non-PII number lists: table rows, sorted lists, arithmetic sequences and measurements."""
    rng, templates = random.Random(0), []

    def random_number_template(max_digits: int) -> str:
        return str(rng.randint(1, 9)) + "#" * rng.randrange(max_digits)

    for _ in range(n_per_type):
        positions, separator = range(rng.randint(2, 6)), rng.choice("    -/")
        step, width = rng.choice([1, 1, 2, 5, 10, 100]), rng.choice([1, 2, 2, 3])
        start = rng.randrange(10) * rng.choice([1, step])
        templates += [
            " ".join(random_number_template(4) for _ in positions),
            separator.join(
                map(
                    str,
                    sorted(rng.randrange(10 ** rng.randint(2, 4)) for _ in positions),
                )
            ),
            separator.join(
                f"{start + step * index:0{width}}"
                for index in range(len(positions) + 2)
            ),
            " ".join(
                f"{random_number_template(3)}.{'#' * rng.randint(1, 6)}"
                for _ in positions[:3]
            ),
        ]
    return rng.sample(sorted(set(templates)), len(set(templates)))


def generate_synthetic_examples(
    spark: SparkSession, passages: Sequence[str] = (), n_sentences: int = 8000
) -> DataFrame:
    """Generate annotated texts with the columns ``doc_id``, ``text``, ``spans`` and ``fold``.

    Half contain a PII value and half a hard negative. The context on each side of the value comes from ``passages``
    half of the time, and otherwise from a fixed set of punctuation marks and phrases.
    """

    def random_int(salt: str, n_choices: int | Column, *extra_keys: Column) -> Column:
        return pmod(xxhash64("id", lit(salt), *extra_keys), n_choices).cast("int")

    def get_choice(choices: Sequence[str], index: Column) -> Column:
        return get(split(lit("\t".join(choices)), "\t"), index)

    def choose(salt: str, choices: Sequence[str]) -> Column:
        return get_choice(choices, random_int(salt, len(choices)))

    def choose_in_fold(salt: str, choices: Sequence[str]) -> Column:
        n_in_fold = ceil((len(choices) - col("fold")) / N_FOLDS)
        return when(
            n_in_fold > 0,
            get_choice(choices, col("fold") + N_FOLDS * random_int(salt, n_in_fold)),
        )

    def fill_placeholder(character: Column, index: Column) -> Column:
        replacements = [
            when(
                character == placeholder,
                substring(
                    lit(alphabet), random_int("value", len(alphabet), index) + 1, 1
                ),
            )
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        ]
        return coalesce(
            *replacements,
            when(character == "~", choose("domain", TOP_LEVEL_DOMAINS)),
            character,
        )

    def maybe_choose_passage(side: str) -> Column:
        return when(random_int(f"has {side}", 2) == 0, choose_in_fold(side, passages))

    is_pii = col("rule") < len(PII_KINDS)
    has_keyword = random_int("announced", 2) == 0
    value = col("value")

    def choose_template(kind: str) -> Column:
        keyword_template = choose_in_fold(
            "shape", _PII_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES.get(kind, ())
        )
        return when(has_keyword, keyword_template).otherwise(
            choose_in_fold("shape", _PII_TEMPLATES[kind])
        )

    list_template = when(
        random_int("listed", 5) < 2,
        choose_in_fold("shape", _generate_number_list_templates()),
    )
    template = coalesce(
        select_by_rule([choose_template(kind) for kind in PII_KINDS]),
        list_template,
        choose_in_fold("shape", _HARD_NEGATIVE_TEMPLATES),
    )
    non_pii_keyword = when(
        random_int("named", 2) == 0, choose_in_fold("cue", NON_PII_KEYWORDS)
    )
    keyword = coalesce(
        select_by_rule(
            [choose_in_fold("cue", CONTEXT_KEYWORDS[kind]) for kind in PII_KINDS]
        ),
        non_pii_keyword,
    )
    checksum_error = when(value.endswith("W"), 1 + random_int("error", 9)).otherwise(0)
    check_digit = (
        (10 + checksum_error - luhn_remainder(translate(value, "LW", "00"))) % 10
    ).cast("string")
    prefix = coalesce(
        maybe_choose_passage("before"), choose("lead", _SENTENCE_PREFIXES)
    )
    before = concat_ws(
        "",
        prefix,
        when(has_keyword, concat(keyword, choose("link", _KEYWORD_CONNECTORS))),
    )
    unit = when(~is_pii & (random_int("unit", 5) == 0), choose("end", _UNITS))
    after = coalesce(
        unit,
        concat(lit(" "), maybe_choose_passage("after")),
        choose("end", _SENTENCE_SUFFIXES),
    )
    start = length("before")
    span = struct(
        select_by_rule(PII_KINDS).alias("kind"),
        start.alias("start"),
        (start + length(value)).alias("end"),
    )
    return (
        spark.range(n_sentences)
        .withColumns(
            {
                "rule": col("id") % (2 * len(PII_KINDS)),
                "fold": random_int("fold", N_FOLDS),
            }
        )
        .withColumns(
            {
                "value": array_join(
                    transform(split(template, ""), fill_placeholder), ""
                ),
                "before": before,
            }
        )
        .withColumn(
            "value", coalesce(regexp_replace(value, lit("[LW]$"), check_digit), value)
        )
        .select(
            col("id").alias("doc_id"),
            concat("before", value, after).alias("text"),
            when(is_pii, array(span)).otherwise(array()).alias("spans"),
            "fold",
        )
    )
