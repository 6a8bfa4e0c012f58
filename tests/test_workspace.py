"""Where jobs write: the session's shared folder, a temporary one only for local sessions."""

from __future__ import annotations

import pytest

from valuekit import workspace as W


class _Conf:
    def __init__(self, value=None):
        self.value = value

    def get(self, key, default=None):
        return self.value if self.value is not None else default


class _Context:
    def __init__(self, master, directory=None):
        self.master = master
        self.directory = directory

    def getCheckpointDir(self):
        return self.directory

    def setCheckpointDir(self, path):
        self.directory = "file:" + path


class _Session:
    def __init__(self, master, conf=None, directory=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master, directory)


def test_uses_the_configured_folder():
    s = _Session("spark://cluster:7077", conf="hdfs://shared/ckpt/")
    assert W.shared_root(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.directory == "file:hdfs://shared/ckpt/"


def test_local_session_gets_a_temporary_folder():
    s = _Session("local[2]")
    root = W.shared_root(s)
    assert "valuekit-" in root and s.sparkContext.directory.endswith(root)


def test_cluster_session_without_folder_fails():
    with pytest.raises(RuntimeError):
        W.shared_root(_Session("spark://cluster:7077"))


def test_run_folders_are_distinct(spark):
    a, b = W.Workspace(spark), W.Workspace(spark)
    assert a.base != b.base and a.path("x").startswith(a.base)
