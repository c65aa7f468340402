from pathlib import Path

import pytest

from scrimmage.sources.files import temporary_subfolder
from scrimmage.workspace import (
    CHECKPOINT_DIR_SETTING,
    _get_temp_dir,
    materialize,
    get_workspace_dir,
)
from tests.support import records


@pytest.mark.parametrize("spelling", ["{}", "{}/", "file://{}"])
def test_checkpoints_use_single_subdirectory_of_shared_dir(
    spark, tmp_path, monkeypatch, spelling
):
    shared_dir = tmp_path / "shared folder"
    original_conf_get = spark.conf.get
    overrides = {CHECKPOINT_DIR_SETTING: spelling.format(shared_dir)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: overrides.get(key) or original_conf_get(key, *default),
    )

    workspace_dir = get_workspace_dir(spark)
    df = materialize(spark.range(2))
    assert (
        get_workspace_dir(spark) == workspace_dir
        and len(list(shared_dir.iterdir())) == 1
    )
    assert any(shared_dir.rglob("part-*")) and records(df) == [(0,), (1,)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_get_temp_dir_raises_for_cluster_master(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        _get_temp_dir(master)


def test_temporary_subfolder_is_removed_on_failure_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "kept").touch()
    with pytest.raises(OSError, match="simulated"), temporary_subfolder(
        spark, str(tmp_path)
    ) as temp_dir:
        Path(temp_dir, "half written").touch()
        raise OSError("simulated failure")
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
