"""Batch jobs for loading, searching and parsing logs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators import search
from tallyhouse.operators.blocks import BlockRule
from tallyhouse.operators.entries import assemble_entries
from tallyhouse.operators.records import LINE_ORDER
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import checkpoint, scratch_folder
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sinks.files import save_table
from tallyhouse.sources.log_tree import read_log_tree

logger = logging.getLogger(__name__)


def load_logs(spark: SparkSession, root: str, output_folder: str) -> DataFrame:
    """Load every file under `root` into the table `lines`, and return that table."""
    return save_table(read_log_tree(spark, root), f"{output_folder}/lines")


def search_logs(
    spark: SparkSession,
    text: str,
    root: str = ".",
    output_folder: str | None = None,
    before: str = "[",
    after: str = "]",
) -> DataFrame:
    """Search every file under `root` for literal text, including error blocks that follow matches.

    Writes the highlighted `listing` in file and line order, `file_matches` for each matching file,
    and `total_matches`. Without an `output_folder` they go to a scratch folder, never into the
    searched tree. Returns the listing with both counts on each row.
    """
    rule = BlockRule(text)
    output_folder = output_folder or scratch_folder(spark, "search")
    # Checkpoint because a sort reads its input twice, which would scan the files a third time.
    results = checkpoint(
        search.search_with_context(read_log_tree(spark, root), rule, before, after)
    )
    matches = results.filter(col("kind") == search.MATCH)
    outputs = {
        "listing": results.orderBy(*LINE_ORDER),
        "file_matches": matches.groupBy("path").agg(count("*").alias("file_matches")),
        "total_matches": matches.agg(count("*").alias("total_matches")),
    }
    listing, file_counts, total = run_concurrently(
        spark,
        *(
            partial(save_table, df, f"{output_folder}/{name}")
            for name, df in outputs.items()
        ),
    )
    total_matches = lit(total.first().total_matches).cast("long")
    return join_lookup(listing, file_counts, ["path"]).withColumn(
        "total_matches", total_matches
    )


def run_saved_searches(
    lines: DataFrame, terms: DataFrame, output_folder: str
) -> DataFrame:
    """Write per-file match counts for all saved searches to `term_counts`, and return that table.

    Null and empty terms are written to `rejected_terms` and logged as a warning.
    """
    rejected_count, term_counts = run_concurrently(
        lines.sparkSession,
        lambda: save_table(
            search.rejected_terms(terms), f"{output_folder}/rejected_terms"
        ).count(),
        lambda: save_table(
            search.term_counts(lines, terms), f"{output_folder}/term_counts"
        ),
    )
    if rejected_count:
        logger.warning(
            "rejected %d saved searches; see %s/rejected_terms",
            rejected_count,
            output_folder,
        )
    return term_counts


def parse_entries(lines: DataFrame, output_folder: str) -> DataFrame:
    """Parse log lines into the table `entries`, each with its stack trace, and return that table."""
    return save_table(assemble_entries(lines), f"{output_folder}/entries")
