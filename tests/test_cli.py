"""Command line entry points."""

import glob
import os
import tempfile

from zonecast.__main__ import main


def test_refresh_and_run_write_outputs(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="zonecast-cli-")
    assert main(["refresh", "--tables", sf001, "--out", out]) == 0
    assert sorted(os.listdir(out)) == ["arrivals", "boundary", "profile"]
    assert "profile" in capsys.readouterr().out
    assert main(["refresh", "--tables", sf001, "--out", out, "--arrivals-only", "--t", "2026-07-13 12:00:00"]) == 0
    res = os.path.join(out, "means")
    assert main(["run", "zone_hour_means", "--tables", sf001, "--out", res]) == 0
    assert glob.glob(os.path.join(res, "part-*"))


def test_run_keeps_an_existing_result_unless_told_to_replace_it(spark, sf001):
    import pytest

    out = tempfile.mkdtemp(prefix="zonecast-cli-")
    res = os.path.join(out, "gaps")
    assert main(["run", "collection_gaps", "--tables", sf001, "--out", res]) == 0
    with pytest.raises(Exception):
        main(["run", "collection_gaps", "--tables", sf001, "--out", res])
    assert main(["run", "collection_gaps", "--tables", sf001, "--out", res, "--overwrite", "--format", "json"]) == 0
    assert glob.glob(os.path.join(res, "part-*.json"))
