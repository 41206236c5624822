"""The command line: listing, running a query and importing text files."""

import os

from lineflow.cli import QUERIES, main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "traffic_by_phone_job:" in out and "word_count_job:" in out
    assert len(QUERIES) >= 74
