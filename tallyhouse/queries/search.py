"""Search queries over the collected log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import highlight
from tallyhouse.jobs.logs import run_saved_searches
from tallyhouse.operators import search
from tallyhouse.operators.blocks import BlockRule, block_extents, block_lines
from tallyhouse.plans.lineage import scratch_folder
from tallyhouse.plans.parallel import repartition_if_small
from tallyhouse.queries.sql_parts import ERROR_BLOCKS_CTE, HIGHLIGHTED_LINE_EXPR
from tallyhouse.sources.tables import read_table

SEARCH_TEXT = "db"


def _load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def search_lines(
    spark: SparkSession,
    data_dir: str,
    text: str = SEARCH_TEXT,
    before: str = "[",
    after: str = "]",
) -> DataFrame:
    """Return lines containing the literal `text`, with their locations and matches highlighted."""
    return search.search_lines(_load_log_lines(spark, data_dir), text, before, after)


SEARCH_LINES_SQL = f"""
    SELECT path, line_no, {HIGHLIGHTED_LINE_EXPR} AS line,
           len(string_split(log_lines.line, 'db')) - 1 AS occurrences
    FROM log_lines WHERE contains(log_lines.line, 'db')
"""


def highlight_matches(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Return all lines with trailing whitespace trimmed and matches highlighted."""
    return _load_log_lines(spark, data_dir).withColumn(
        "line", highlight(col("line"), text)
    )


HIGHLIGHT_MATCHES_SQL = (
    f"SELECT path, line_no, {HIGHLIGHTED_LINE_EXPR} AS line FROM log_lines"
)


def error_headers(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Return matching lines that report an error with an exception."""
    return search.find_error_headers(_load_log_lines(spark, data_dir), BlockRule(text))


ERROR_HEADERS_SQL = """
    SELECT * FROM log_lines
    WHERE contains(line, 'db') AND regexp_matches(line, '(?is)error.*exception')
"""


def error_blocks(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Return the line range of each error block whose header contains `text`."""
    return block_extents(block_lines(_load_log_lines(spark, data_dir), BlockRule(text)))


ERROR_BLOCKS_SQL = f"""
    WITH RECURSIVE {ERROR_BLOCKS_CTE}
    SELECT path, start_line, coalesce(max(line_no), start_line) AS end_line,
           count(line_no) AS body_lines,
           count(*) FILTER (contains(line, repeat('*', 29))) AS delimiters
    FROM blocks LEFT JOIN placed_lines USING (path, start_line) GROUP BY path, start_line
"""


def search_with_context(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Return highlighted matches with their error blocks as context."""
    return search.search_with_context(_load_log_lines(spark, data_dir), BlockRule(text))


SEARCH_WITH_CONTEXT_SQL = f"""
    WITH RECURSIVE {ERROR_BLOCKS_CTE}
    SELECT path, line_no, if(start_line IS NULL, 'match', 'context') AS kind,
           {HIGHLIGHTED_LINE_EXPR} AS line
    FROM placed_lines WHERE start_line IS NOT NULL OR contains(placed_lines.line, 'db')
"""


def matches_per_file(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Count matching lines per file, with and without error blocks; the total has a null path."""
    file_counts = search.count_matches_per_file(
        _load_log_lines(spark, data_dir), BlockRule(text)
    )
    return file_counts.unionByName(
        search.sum_file_counts(file_counts), allowMissingColumns=True
    )


MATCHES_PER_FILE_SQL = f"""
    WITH RECURSIVE {ERROR_BLOCKS_CTE}
    SELECT path, count(*) FILTER (start_line IS NULL) AS matches, count(*) AS plain_hits
    FROM placed_lines WHERE contains(line, 'db') GROUP BY ROLLUP (path)
"""


def matches_total(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Count matching lines across all files, with and without error blocks."""
    return search.sum_file_counts(
        search.count_matches_per_file(_load_log_lines(spark, data_dir), BlockRule(text))
    )


MATCHES_TOTAL_SQL = (
    f"SELECT matches, plain_hits FROM ({MATCHES_PER_FILE_SQL}) WHERE path IS NULL"
)


def search_nearby_lines(
    spark: SparkSession, data_dir: str, text: str = "timeout"
) -> DataFrame:
    """Return each match with three context lines before and after it, in numbered excerpts."""
    return search.find_nearby_lines(_load_log_lines(spark, data_dir), text)


SEARCH_NEARBY_LINES_SQL = """
    WITH shown AS (
        SELECT *, line_no - row_number() OVER (PARTITION BY path ORDER BY line_no) AS skipped
        FROM log_lines l SEMI JOIN (SELECT * FROM log_lines WHERE contains(line, 'timeout')) hit
          ON hit.path = l.path AND l.line_no BETWEEN hit.line_no - 3 AND hit.line_no + 3
    )
    SELECT path, line_no, dense_rank() OVER (PARTITION BY path ORDER BY skipped) AS excerpt_no,
           if(contains(line, 'timeout'), 'match', 'context') AS kind, line
    FROM shown
"""


def search_many_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per saved search and file. Null and empty terms are reported as rejected."""
    lines = repartition_if_small(_load_log_lines(spark, data_dir))
    terms = read_table(spark, data_dir, "search_terms")
    return run_saved_searches(lines, terms, scratch_folder(spark, "searches"))


SEARCH_MANY_TERMS_SQL = """
    SELECT term_id, path, count(line) AS matches,
           coalesce(sum(len(string_split(line, term)) - 1), 0)::BIGINT AS occurrences,
           min(line_no) AS first_line
    FROM (SELECT * FROM search_terms WHERE term <> '') LEFT JOIN log_lines ON contains(line, term)
    GROUP BY term_id, path
"""
