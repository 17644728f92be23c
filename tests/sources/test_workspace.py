from pathlib import Path
from unittest.mock import Mock

import pytest

from millrace.errors import JobError
from millrace.sources.files import StoragePath
from millrace.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    run_folder,
    scratch_folder,
    get_checkpoint_dir,
    stage_as_parquet,
)
from tests.support import data_files


def test_writes_intermediate_data_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert Path(run_folder(spark, "job")).parent == checkpoint_dir
    assert run_folder(spark, "job") != run_folder(spark, "job")
    for materialize in (checkpoint, lambda df: stage_as_parquet(df, "numbers")):
        files_before = set(data_files(checkpoint_dir))
        assert materialize(spark.range(5)).count() == 5
        assert set(data_files(checkpoint_dir)) - files_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(JobError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)


def test_only_scratch_folder_is_removed_on_context_exit(spark):
    staged_df = stage_as_parquet(spark.range(3), "lasting")
    with scratch_folder(spark, "brief") as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir}/rows")
    assert not StoragePath(spark, scratch_dir).exists() and staged_df.count() == 3
