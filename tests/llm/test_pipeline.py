from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, upper

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_documents, generate_text, read_sorted_rows
from tests.support import frame, rows_of, write_rows


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    result = corpus_pipeline.run(spark, small_dir)
    language_filtered, deduplicated, decontaminated, mixed, sharded = (
        spark.read.parquet(str(tmp_path / name)).orderBy("doc_id").collect()
        for name, _ in corpus_pipeline.STAGES
    )
    docs_with_letters = [
        doc
        for doc in read_sorted_rows(small_dir)
        if any(map(str.isalpha, doc["text"] or ""))
    ]
    assert [row.asDict() for row in language_filtered] == docs_with_letters

    components = brute_force.find_connected_components(
        {row.doc_id: brute_force.fingerprint(row.text) for row in language_filtered}
    )
    assert (
        deduplicated
        == [row for row in language_filtered if components[row.doc_id] == row.doc_id]
        != language_filtered
    )

    benchmark_items = [
        tuple(item.values()) for item in read_sorted_rows(small_dir, "benchmark")
    ]
    contamination = brute_force.contamination(
        [row.text for row in deduplicated], benchmark_items
    )
    is_clean = [
        not matches or 20 * len(matches) < word_count
        for word_count, matches, _ in contamination
    ]
    assert (
        decontaminated
        == [row for row, keep in zip(deduplicated, is_clean) if keep]
        != deduplicated
    )

    words_before, words_after = (
        sum(len(brute_force.split_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert set(mixed) <= set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)

    assert [row[:-2] for row in sharded] == mixed and result.count() == len(mixed)
    assert {row.shard for row in sharded} == set(range(8))
    assert len({(row.shard, row.slot) for row in sharded}) == len(mixed)


def test_language_filter_drops_unknown_languages_and_texts_without_letters(
    spark, small_dir
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    invalid_rows = [
        (-1, "Погода хорошая и дети играют со своими друзьями"),
        (-2, "12 34"),
        (-3, None),
    ]
    combined_df = docs.unionByName(
        frame(spark, "doc_id bigint, text string", invalid_rows), True
    )
    assert rows_of(
        corpus_pipeline.keep_known_languages(spark, combined_df, small_dir)
    ) == rows_of(docs)


def write_tables(docs, folder) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark_items = [(1, generate_text(41, 30)), (None, None)]
    write_rows(
        folder / "benchmark.parquet", "item_id bigint, text string", benchmark_items
    )
    return str(folder)


def test_cli_writes_edge_case_rows_to_shards(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    output_dir = str(tmp_path / "out")
    work_dir = tmp_path / "work"
    corpus_pipeline.main(
        [write_tables(docs, tmp_path), output_dir, "--work", str(work_dir)], spark
    )
    completed_stages = {marker.parent.name for marker in work_dir.glob("*/*/_SUCCESS")}
    assert completed_stages == {name for name, _ in corpus_pipeline.STAGES}
    shards = spark.read.parquet(output_dir)
    assert shards.columns == [*docs.columns, "slot", "shard"]
    assert {row.doc_id for row in shards.collect()} == {-(2**63), 4, 5, 6, 2**63 - 1}


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark).limit(0)
    result = corpus_pipeline.run(spark, write_tables(docs, tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"] and result.count() == 0


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def filter_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def fail_once_stage(spark, docs, sf_dir):
        calls.append("second")
        error_expr = raise_error("stopped while writing").cast("string")
        return docs.withColumn(
            "text", error_expr if calls.count("second") == 1 else upper("text")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    schema = "doc_id bigint, text string"
    work_dir = tmp_path / "work"
    data_dir = write_tables(frame(spark, schema, [(1, "a"), (2, "b")]), tmp_path)
    with pytest.raises(Exception, match="stopped while writing"):
        corpus_pipeline.run(spark, data_dir, str(work_dir))
    for _ in range(2):
        assert rows_of(corpus_pipeline.run(spark, data_dir, str(work_dir))) == [
            (2, "B")
        ]
    assert calls == ["first", "second", "second"]
    assert {path.name for path in work_dir.glob("*/*")} == {
        "first",
        "second",
        "second-2",
    }

    frame(spark, schema, [(3, "c")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert rows_of(corpus_pipeline.run(spark, data_dir, str(work_dir))) == [
        (2, "B"),
        (3, "C"),
    ]
