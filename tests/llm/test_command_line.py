import pytest
from pyspark.errors import AnalysisException

from martshift.llm import queries
from martshift.llm.__main__ import main
from tests.support.results import row_multiset


def test_command_writes_full_result_and_fails_if_output_exists(
    spark, small_folder, tmp_path
):
    output_path = str(tmp_path / "flags")
    command = ["decontamination", "--data", small_folder, "--out", output_path]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert row_multiset(spark.read.parquet(output_path)) == row_multiset(
        queries.decontamination(spark, small_folder)
    )


def test_rejects_unknown_command(capsys):
    with pytest.raises(SystemExit):
        main(["polish", "--data", "corpus", "--out", "result"])
    assert "line-dedup" in capsys.readouterr().err
