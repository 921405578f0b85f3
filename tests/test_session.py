"""Checkpoint folder selection: the session's setting wins; a scratch folder
is registered only when none is set."""

import os

import pytest

from cohortscope.session import ensure_checkpoint_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default

    def set(self, key, value):
        raise AssertionError("the checkpoint setting must not be changed at runtime")


class _Context:
    master = "local[2]"

    def __init__(self, current=None):
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, folder):
        self.current = folder


class _Session:
    def __init__(self, conf_value=None, context_dir=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_dir)


def test_configured_folder_wins():
    s = _Session("hdfs://shared/ckpt")
    assert ensure_checkpoint_dir(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.current == "hdfs://shared/ckpt"


def test_existing_context_folder_is_kept():
    s = _Session(None, "/shared/ckpt/abc")
    assert ensure_checkpoint_dir(s) == "/shared/ckpt/abc"


def test_unset_gets_a_scratch_folder():
    s = _Session()
    folder = ensure_checkpoint_dir(s)
    assert os.path.isdir(folder) and s.sparkContext.current == folder


def test_a_cluster_needs_a_shared_folder():
    s = _Session(None)
    s.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(s)
