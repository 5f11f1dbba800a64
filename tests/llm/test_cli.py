import pytest

from airtally.llm import cli
from tests.llm.corpus import collect_sorted_rows


def test_job_accepts_parameters_and_saves_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_path = str(tmp_path / "verdicts")
    cli.main(
        ["url_verdicts", sample_dir, 'rules={"net": "block"}', "--save", output_path]
    )
    verdicts = set(
        collect_sorted_rows(spark.read.parquet(output_path), "rule", "verdict")
    )
    assert verdicts == {(None, "allow"), ("net", "block")}


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.splitlines())
