import gzip
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from tallyhouse.sources import exports, text_files
from tallyhouse.sources.log_tree import read_log_tree
from tests.support import configured, frame, make_numbered_lines, rows_of, write_files

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def get_expected_lines(files: dict[str, str]) -> list[tuple]:
    return sorted(
        row
        for path, content in files.items()
        if content
        for row in make_numbered_lines(path, content.removesuffix("\n").split("\n"))
    )


def test_product_parsing_preserves_text_verbatim(spark):
    # Synthetic lines, three of which are intentionally malformed.
    lines = ['2|3| "Pro" bat||9.995|u|extra', "1|2|a|b|5", "", "1|2|a|b|12,99|u"]
    parsed_df = exports.parse_export(
        frame(spark, "product_text", make_numbered_lines("p", lines)),
        exports.PRODUCTS_LAYOUT,
    )
    assert rows_of(exports.select_valid_rows(parsed_df)) == [
        ("p", 1, 2, 3, ' "Pro" bat', "", Decimal(10), "u")
    ]
    assert rows_of(exports.select_invalid_lines(parsed_df)) == [
        ("p", 2, lines[1], "short"),
        ("p", 3, "", "short"),
        ("p", 4, lines[3], "bad_number"),
    ]


def test_export_layout_rejects_unsupported_types():
    with pytest.raises(ValueError, match="day cannot be read as date"):
        exports.ExportLayout(",", StructType().add("day", DateType()))


def test_export_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "big.txt": "".join(f"line {n}\n" for n in range(900)),
        "a b/100%+.txt": "x\n\ny",
    }
    extra_files = {"_SUCCESS": "marker", "packed.gz": gzip.compress(b"one\r\ntwo\r\n")}
    input_dir = write_files(tmp_path / "in (1)", files | extra_files)
    with configured(spark, SMALL_SPLIT_CONF):
        with text_files.numbered(
            text_files.read_text(spark, input_dir), input_dir
        ) as lines_df:
            assert rows_of(lines_df) == get_expected_lines(
                files | {"packed.gz": "one\ntwo"}
            )


def test_hidden_export_files_are_reported_by_name(spark, tmp_path, caplog):
    hidden_files = dict.fromkeys(["_late.txt", ".x/c.txt", "deep/er/_old/d.txt"], "x")
    allowed_files = {
        "a.txt": "x",
        "_temporary/0/_part": "x",
        ".notes.crc": "x",
        "deep/.keep": "",
    }
    input_dir = write_files(tmp_path, hidden_files | allowed_files)
    with pytest.raises(
        text_files.HiddenFileError, match=r": \.x, _late\.txt, deep/er/_old$"
    ):
        text_files.read_text(spark, input_dir)
    with pytest.raises(text_files.HiddenFileError, match=r": _late\.txt$"):
        text_files.read_text(spark, f"{input_dir}/_late.txt")
    text_files.stream_text(spark, input_dir)
    assert "_late.txt" in caplog.text


def test_single_file_input_uses_file_name_as_path(spark, tmp_path):
    file_path = (
        write_files(tmp_path, {"july 1.txt": "a\nb", "other": "c"}) + "/july 1.txt"
    )
    with text_files.numbered(
        text_files.read_text(spark, file_path), file_path
    ) as lines_df:
        assert rows_of(lines_df) == make_numbered_lines("july 1.txt", "ab")


def test_preaggregation_counts_all_lines_and_numbers_flagged_lines(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"f": "".join("ab"[n % 100 == 0] + "\n" for n in range(1, 1001))}
    )
    with configured(spark, SMALL_SPLIT_CONF):
        is_flagged = col("line") == "b"
        counts_df = text_files.preaggregate_lines(
            text_files.read_text(spark, input_dir), input_dir, is_flagged, "line"
        )
    assert rows_of(counts_df.filter(is_flagged)) == [
        ("f", n, "b", 1) for n in range(100, 1001, 100)
    ]
    assert counts_df.agg(F.sum("n")).first()[0] == 1000 > 50 * counts_df.count()


@pytest.mark.parametrize("range_bytes", [1, 7, 1 << 20])
def test_log_lines_are_independent_of_byte_range_size(spark, tmp_path, range_bytes):
    rng = Random(4)
    files = {
        ".hidden": "\ufeffa\r\nb\rc\r\n",
        "_spool/50% of %20.log": "no final line feed",
        "a/b/c/é:1.gz": "\n\n小型\n\n",
        "empty": "",
        "blank": "\n",
        "random": "".join(rng.choices("é \n", k=300)),
    }
    root = write_files(tmp_path / "100% logs", files)
    assert rows_of(read_log_tree(spark, root, range_bytes)) == get_expected_lines(files)


def test_log_line_can_span_multiple_byte_ranges(spark, tmp_path):
    files = {"long": f"a\n{'x' * 300_000}\nb"}
    assert rows_of(
        read_log_tree(spark, write_files(tmp_path, files), 50_000)
    ) == get_expected_lines(files)


def test_large_directory_tree_is_listed_in_multiple_passes(spark, tmp_path):
    files = {f"{a}/{b}/log": f"{a}{b}" for a in range(4) for b in range(3)}
    root = write_files(tmp_path, files)
    (tmp_path / "0" / "cycle").symlink_to(tmp_path)
    assert rows_of(
        read_log_tree(spark, root, folders_per_task=2)
    ) == get_expected_lines(files)


def test_read_log_tree_tolerates_binary_files(spark, tmp_path):
    root = write_files(tmp_path, {"core": b"\xffdb\x00\n"})
    assert rows_of(read_log_tree(spark, root)) == [("core", 1, "\ufffddb\x00")]


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert rows_of(read_log_tree(spark, str(tmp_path))) == []
    with pytest.raises(FileNotFoundError, match="missing"):
        read_log_tree(spark, str(tmp_path / "missing"))
