import errno
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.files import publish_text
from spendlake.runtime.scratch import (
    materialize,
    materialize_all,
    get_checkpoint_folder,
    staging_area,
)
from spendlake.runtime.session import overriding


def test_staging_area_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.rglob("*"))
    with pytest.raises(InterruptedError), staging_area(spark):
        for staged_df in materialize_all(spark.range(1), spark.range(2)):
            assert all(str(checkpoint_dir) in file for file in staged_df.inputFiles())
        raise InterruptedError
    assert set(checkpoint_dir.rglob("*")) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=30)

    def run_step(name):
        sc.setLocalProperty("owner", f"{sc.getLocalProperty('owner')}/{name}")
        write_barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "job")
    assert run_concurrently(spark, [lambda: run_step("a"), lambda: run_step("b")]) == [
        "job/a",
        "job/b",
    ]


def test_overridden_config_is_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    with overriding(
        spark, {"spark.sql.shuffle.partitions": "3", "spendlake.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_publish_text_rejects_overwrite_without_hard_link_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("os.link", Mock(side_effect=OSError(errno.ENOTSUP, "no links")))
    publish_text(spark, f"{tmp_path}/a", "first")
    with pytest.raises(FileExistsError):
        publish_text(spark, f"{tmp_path}/a", "second")
    assert [path.read_text() for path in tmp_path.glob("[!.]*")] == ["first"]
