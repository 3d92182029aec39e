"""Tests for persisted layers: rebuilds, failure handling, resuming, and the CLI."""

import csv
import re
import shutil
from pathlib import Path

import pytest

from deskclock.__main__ import main
from deskclock.jobs import get_all_jobs
from deskclock.plans import layers, queries
from deskclock.schema import column_names
from deskclock.sources.ingest import ingest_folder
from tests.support import desks


@pytest.fixture
def csv_exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for table, rows in desks.make_example_dataset().items():
        with open(
            folder / f"{table.removeprefix('support_')}.csv", "w", newline=""
        ) as file:
            writer = csv.DictWriter(file, column_names(desks.INPUT_SCHEMAS[table]))
            writer.writeheader()
            writer.writerows(rows)
    return str(folder)


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    cli_output = capsys.readouterr().out
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert all(
        name in cli_output and f"| `{name}` |" in docs for name in get_all_jobs()
    )
