import pytest

from tallyhouse.cli import main
from tallyhouse.streaming import error_bursts
from tests.support import read_output_text, write_files, write_rows


def test_search_prints_matches_blocks_and_counts(spark, tmp_path, capsys):
    write_files(
        tmp_path,
        {"a.log": "db up\nquiet\nerror: db exception\n\tat x\n", "b.log": "db"},
    )
    main(["search", "db", str(tmp_path), "--before", "<", "--after", ">"], spark)
    assert capsys.readouterr().out.splitlines() == [
        "a.log: 2 matching",
        "       1: <db> up",
        "       3: error: <db> exception",
        "       4  \tat x",
        "b.log: 1 matching",
        "       1: <db>",
        "3 matching in all files",
    ]


def test_empty_search_text_exits_with_error_message(spark, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["search", ""], spark)
    assert "must not be empty" in capsys.readouterr().err


def test_job_applies_cli_options(spark, small_dir, tmp_path):
    main(["price-list", small_dir, str(tmp_path), "--bound", "-1000"], spark)
    assert read_output_text(tmp_path) == ""
    main(["price-list", small_dir, str(tmp_path), "--single-file"], spark)
    assert read_output_text(tmp_path) != ""


def test_query_prints_and_saves_result(spark, small_dir, tmp_path, capsys):
    main(["query", "preview_top", small_dir, "--output", str(tmp_path)], spark)
    assert "total_amount" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_list_queries_prints_descriptions(capsys):
    main(["list-queries"])
    assert "top_products_per_day: Each day's five products" in capsys.readouterr().out


def test_streaming_job_runs_to_completion(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0",
        "log_lines",
        [("f", 1, "2014-07-01 00:00:00.000 ERROR [db] x")],
    )
    main(["stream-error-bursts", str(tmp_path / "in"), str(tmp_path / "out")], spark)
    assert error_bursts.read(spark, str(tmp_path / "out")).count() == 1


def test_indexes_and_searches_logs(spark, tmp_path, capsys):
    log_dir = write_files(tmp_path / "logs", {"a.log": "db\ndb up"})
    index_dir = str(tmp_path / "index")
    main(["index-logs", log_dir, index_dir], spark)
    main(["find-words", index_dir, "db", "up"], spark)
    main(["list-outdated", index_dir], spark)
    stdout = capsys.readouterr().out
    assert (
        "|a.log|2 " in stdout and "|a.log|1 " not in stdout and index_dir not in stdout
    )
