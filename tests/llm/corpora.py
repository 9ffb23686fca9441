"""Synthetic test documents."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus two that need escaping.
CONFLICTING_COLUMNS = (
    "key KEY_ size draw plan group row_digest bytes weight count fingerprint component_id chunks "
    "score guess spans found n_words position number digest licence token bucket a.b c`d"
).split()


def generate_text(seed: int, n_words: int) -> str:
    random = Random(seed)
    return " ".join(f"w{random.randrange(10**6)}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and huge texts, ties, duplicate rows and IDs."""
    shared_text = "\n".join(generate_text(line, 5) for line in range(20))
    return [
        (1, None, None, None),
        (2, "", "en", ""),
        (3, " \t\n\n\r\v\f", "en", "a"),
        *[(4, shared_text, "en", "a")] * 3,
        (4, generate_text(40, 30), "de", "b"),
        (None, shared_text, None, "b"),
        (None, generate_text(41, 30), "en", None),
        (None, None, "de", "b"),
        (-(2**63), "É\u00a0ß 小型\U0001f600 İ\0x\u2028y K", "de", "é"),
        (
            2**63 - 1,
            "\n".join(generate_text(line, 12) for line in range(100, 8100)),
            "en",
            "a",
        ),
        (5, "z" * 1_000_000, "de", "b"),
        (6, "la " * 30_000, "en", "b"),
        (7, "12 34 !!", "en", "a"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return the edge-case rows in multiple partitions, plus columns with conflicting names."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    extra_columns["tags"] = create_map(lit("k"), array(lit(1)))
    docs_df = frame(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()).repartition(3)
    return docs_df.select(
        "*", *(column.alias(name) for name, column in extra_columns.items())
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return frame(
        spark, DOCUMENTS_SCHEMA, [(n, text, "en", "a") for n, text in enumerate(texts)]
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_sorted_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table and return its rows sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
