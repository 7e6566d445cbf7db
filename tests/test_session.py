"""Where jobs put what they publish: the shared folder named by the session."""

import pytest

from kassa.session import run_folder, shared_root


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Context:
    def __init__(self, values, checkpoint_dir=None):
        self._conf = _Conf(values)
        self._dir = checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir


class _Session:
    """A stand-in exposing only the settings the helper reads."""

    def __init__(self, conf=None, context_conf=None, checkpoint_dir=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(context_conf or {}, checkpoint_dir)


def test_checkpoint_setting_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/ckpt/", "spark.sql.warehouse.dir": "hdfs://nn/wh"})
    assert shared_root(s) == "hdfs://nn/ckpt"
    first, second = run_folder(s, "job"), run_folder(s, "job")
    assert first.startswith("hdfs://nn/ckpt/kassa/job-") and first != second


def test_fallbacks_in_order():
    assert shared_root(_Session(context_conf={"spark.checkpoint.dir": "s3://b/c"})) == "s3://b/c"
    assert shared_root(_Session(checkpoint_dir="s3://b/ctx/uuid")) == "s3://b/ctx/uuid"
    assert shared_root(_Session({"spark.sql.warehouse.dir": "s3://b/wh/"})) == "s3://b/wh/_checkpoints"
    with pytest.raises(RuntimeError):
        shared_root(_Session())
