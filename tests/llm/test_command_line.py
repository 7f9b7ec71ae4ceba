import pytest

from ledgerloom.llm import __main__ as command_line


def test_job_writes_output_and_fails_if_path_exists(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "start_session", lambda: spark)
    arguments = [
        "quality_report",
        "--tables",
        str(data_dir / "sf0.001"),
        "--out",
        str(tmp_path / "report"),
    ]
    command_line.main(arguments)
    assert spark.read.parquet(str(tmp_path / "report")).filter("kept").count() > 0
    with pytest.raises(Exception, match="already exists"):
        command_line.main(arguments)
