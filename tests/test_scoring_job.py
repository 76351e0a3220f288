"""Tests for model bundles and the end-to-end scoring job: training, reuse, retraining and restarts."""

import json
import re
from dataclasses import replace

import pytest
from tests.odd_tables import generate_feed_rows
from walletscore import __main__ as command_line
from walletscore.queries import inputs


def write_feed(path, rows):
    field_names = ("userWallet", "txType", "amount", "blockTimestamp")
    path.write_text(
        json.dumps(
            [dict(zip(field_names, row[1:5], strict=True)) for row in rows], indent=1
        )
    )
    return str(path)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def stop(*args):
    raise SystemExit


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return inputs.materialize_features(spark, odd_dir)


def test_cli_prints_report(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    feed_path = write_feed(tmp_path / "feed.json", generate_feed_rows()[:5])
    command_line.main(
        ["--input", feed_path, "--output", f"{tmp_path}/out", "--grids", "compact"]
    )
    report = capsys.readouterr().out
    assert "Models (trained)" in report and "Score ranges" in report
    assert re.findall(r"top +(\d) ", report) == list("12345")
