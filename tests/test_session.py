"""The shared folder for intermediate tables."""

from types import SimpleNamespace

import pytest

from raidlens.session import checkpoint_dir, stored


def test_cluster_without_shared_folder_is_refused():
    """A stand-in session: a cluster master and no checkpoint setting."""
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default), sparkContext=SimpleNamespace(master="spark://head:7077")
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)


def test_stored_keeps_an_empty_table(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert stored(df, "empty").dtypes == df.dtypes
