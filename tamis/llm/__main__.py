"""Run a corpus job on a folder of tables and publish its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamis.llm import queries
from tamis.llm.decontamination import drop_contaminated
from tamis.llm.jaccard_join import drop_near_duplicates, link_counts
from tamis.llm.mixing import mix_documents
from tamis.llm.periodic_runs import collapse_runs
from tamis.llm.pii import redact_personal_data
from tamis.llm.quality_rules import drop_low_quality
from tamis.llm.secret_scan import redact_secrets
from tamis.llm.substring_dedup import remove_repeats
from tamis.session import build_session
from tamis.sources.outputs import publish_table
from tamis.sources.tables import read_table


def _on_tables(
    operator: Callable[..., DataFrame],
    names: Sequence[str],
    spark: SparkSession,
    folder: str,
) -> DataFrame:
    return operator(*(read_table(spark, folder, name) for name in names))


def _get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return jobs keyed by name: the reports in ``queries`` and the operators that only require input tables."""
    reports = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    document_operators = (
        *(
            drop_low_quality,
            drop_near_duplicates,
            link_counts,
            remove_repeats,
            collapse_runs,
        ),
        *(redact_secrets, redact_personal_data, mix_documents),
    )
    input_tables = dict.fromkeys(document_operators, ["documents"]) | {
        drop_contaminated: ["documents", "benchmark"]
    }
    return reports | {
        operator.__name__: partial(_on_tables, operator, names)
        for operator, names in input_tables.items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m tamis.llm``."""
    parser = argparse.ArgumentParser(prog="tamis.llm", description=__doc__)
    parser.add_argument("job", choices=_get_jobs())
    parser.add_argument("--input", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="folder to publish in")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    args = parser.parse_args(argv)
    publish_table(
        _get_jobs()[args.job](build_session(args.master), args.input), args.output
    ).show()


if __name__ == "__main__":
    main()
