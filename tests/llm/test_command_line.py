import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.__main__ import main
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import rows_of, write_rows


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    # Dummy password, used only for this test.
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [(1, "passwd=abc123xyz", "en", "a")],
    )
    args = ["redact", str(tmp_path), str(tmp_path / "out")]
    main(args, spark)
    assert rows_of(spark.read.parquet(args[-1])) == [(1, "passwd=[SECRET]", "en", "a")]
    with pytest.raises(AnalysisException, match="already exists"):
        main(args, spark)
