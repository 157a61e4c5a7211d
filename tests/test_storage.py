"""Tests for scratch tables and snapshot tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ladderlens.sources.tables import create_literal_df, overwrite_table
from ladderlens.storage.scratch import scratch_scope, get_checkpoint_root, stage


def test_staged_tables_are_stored_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = stage(spark.range(2))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_file.exists()
    assert outer_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_checkpoint_root_requires_configured_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_overwrite_table_rejects_existing_non_table_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def rows(spark, *values):
    return create_literal_df(spark, values, "bucket int, value string")
