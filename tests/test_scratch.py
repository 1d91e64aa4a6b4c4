from pathlib import Path
from urllib.parse import urlparse

import pytest

from matricula.filesystem import FileSystem
from matricula.scratch import scratch_scope, materialize


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cleanup_deletes_only_data_materialized_in_scope(spark):
    before_df = materialize(spark.range(3), "before")
    with scratch_scope() as cleanup:
        scoped_df = materialize(before_df.selectExpr("id * 2 AS id"), "step")
    result_df = materialize(scoped_df.selectExpr("id + 1 AS id"), "result")
    folders = [get_input_folder(df) for df in (before_df, scoped_df, result_df)]
    cleanup()
    assert [folder.exists() for folder in folders] == [True, False, True]
    assert sorted(row.id for row in result_df.collect()) == [1, 3, 5]


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).make_temporary_folder(str(tmp_path))
