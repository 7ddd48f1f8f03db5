"""Test the four-stage pipeline and the CLI, from CSV input to forecast export."""

import pandas as pd
import pytest

from panelcast import cli

SMALL_SETTINGS_JSON = '{"recipe": {"lags": [91, 364], "ewm_alphas": [0.5], "ewm_shifts": [91]}, "boosting": {"rounds": 2}}'


@pytest.fixture(autouse=True)
def command_line_uses_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "series_catalog" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "stage_table",
            "--data",
            sample_dir,
            "--work",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (tmp_path / "days").is_dir() and len(pd.read_parquet(tmp_path / "out")) > 0
    with pytest.raises(SystemExit, match="takes no rounds"):
        cli.main(["run", "stage_table", "--data", sample_dir, "--rounds", "5"])
    with pytest.raises(SystemExit, match="needs --work"):
        cli.main(["run", "stage_table", "--data", sample_dir])
