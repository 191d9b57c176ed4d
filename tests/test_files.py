"""Tests for JSON files and write-once directories on the local file system and Hadoop ViewFs."""

from uuid import uuid4

import pytest

from doorstep.sources.commits import CommitLog
from doorstep.sources.files import HadoopPath


@pytest.fixture(params=["local", "mounted"])
def root(request, spark, tmp_path):
    if request.param == "local":
        return HadoopPath(spark, str(tmp_path))
    mount_table = f"t{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./store", tmp_path.as_uri()
    )
    return HadoopPath(spark, f"viewfs://{mount_table}/store")


def test_write_json_overwrites_entire_file(root):
    for record in ({"version": 1}, {"label": "오후4-5시"}):
        (root / "prod/latest.json").write_json(record)
        assert (root / "prod/latest.json").read_json() == record
    assert (root / "prod").names() == ["latest.json"]


def test_commit_is_visible_only_when_complete_and_is_never_overwritten(root):
    def write(commit_dir):
        (commit_dir / "rows.json").write_json([1])

    def write_and_fail(commit_dir):
        write(commit_dir)
        raise RuntimeError("stopped")

    log = CommitLog(root)
    assert root.names() == []
    with pytest.raises(RuntimeError):
        log.append(write_and_fail)
    assert (log.numbers(), log.last()) == ([], None)
    log.append(write)
    assert not log.folder(0).write_once(write_and_fail)
    assert (log.numbers(), log.last()) == ([0], 0)
