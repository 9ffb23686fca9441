"""From raw documents to balanced training shards.

    python corpus_pipeline.py TABLES OUTPUT [--work FOLDER]

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of Parquet tables, and consumes
the full output of the previous stage. All but the last preserve the schema of `docs`. Each stage's
operator defines how nulls, empty texts and duplicates are handled. Empty input gives empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from tallyhouse.filesystem import Folder
from tallyhouse.llm import decontamination, language, mixing, sharding, simhash
from tallyhouse.llm.queries import is_held_out, read_corpus_table
from tallyhouse.plans.lineage import scratch_folder
from tallyhouse.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or no confident match in a language model trained on `lang`.

    Rows with a null `lang` are classified like any other. If every `lang` is null, all are dropped.
    """
    model = language.fit_languages(docs.filter(~is_held_out()))
    return language.filter_by_language_score(
        docs, model, unlearned_odds=language.UNKNOWN_LANGUAGE_ODDS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mixing.mix(docs, mixing.cyclic_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard` and `slot` columns. Duplicate texts go to the same shard."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared scratch folder.

    If `work_folder` is set, results are stored there and a rerun resumes after the last completed
    stage. Changed input files trigger a full rerun; changed stage logic requires a new folder.
    """
    if work_folder:
        folder = f"{work_folder}/{_input_fingerprint(spark, sf_dir)}"
    else:
        folder = scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = _read_or_materialize(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the path, size and modification time of every input file that contains rows."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    documents, benchmark = (
        spark.read.parquet(f"{sf_dir}/{table}.parquet").select(
            xxhash64(*metadata_cols).alias("file")
        )
        for table in ("documents", "benchmark")
    )
    file_hashes = documents.union(benchmark).distinct()
    return file_hashes.agg(F.hex(zeroifnull(bit_xor("file")))).first()[0]


def _read_or_materialize(
    spark: SparkSession, stem: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed table at `stem`, computing and writing it first if there is none.

    Partial output from an interrupted write is left in place; retries use `stem-2`, and so on.
    """
    path, attempt = stem, 1
    while (folder := Folder(spark, path)).exists():
        if folder.glob("_SUCCESS"):
            return spark.read.parquet(path)
        attempt += 1
        path = f"{stem}-{attempt}"
    compute().write.parquet(path)
    return spark.read.parquet(path)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline from the command line and write a folder for each shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work", help="shared folder for the stages, from which a run can resume"
    )
    options = parser.parse_args(arguments)
    sharded = run(spark or build_session("corpus"), options.tables, options.work)
    sharding.write_shards(sharded, options.output)


if __name__ == "__main__":
    main()
