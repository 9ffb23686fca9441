"""CLI for corpus preprocessing: `python -m tallyhouse.llm COMMAND TABLES OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import extraction, queries, secret_scan
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.session import build_session


def _redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each secret in the documents with a redaction marker."""
    return secret_scan.redact_secrets(read_corpus_table(spark, data_dir))


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract main text from `pages` with a model trained on `labelled_pages` (html, main_text)."""
    weights = extraction.fit_extractor(
        read_corpus_table(spark, data_dir, "labelled_pages")
    )
    return extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), weights
    )


COMMANDS = {
    "extract": _extract,
    "languages": queries.document_languages,
    "quality": queries.quality_verdicts,
    "licences": queries.licence_findings,
    "secrets": queries.secret_findings,
    "redact": _redact,
    "near-duplicates": queries.near_duplicate_groups,
    "drop-repeats": queries.texts_without_repeats,
    "contamination": queries.benchmark_contamination,
    "mix": queries.source_mix,
    "shards": queries.balanced_shards,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and write its result as Parquet to a new folder."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__.splitlines()[0])
        subparser.add_argument("tables", help="folder that holds the Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    args.run(spark or build_session("corpus"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
