"""Where intermediate tables go: the shared checkpoint folder, never a guess on a cluster."""

import pytest

from ledgerlens.session import checkpoint_dir, work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext, so no cluster is needed."""

    def __init__(self, master, conf=None, current=None):
        self.master = master
        self.conf = _Conf(conf or {})
        self.current = current

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, folder):
        self.current = folder


class _Session:
    def __init__(self, context, conf=None):
        self.sparkContext = context
        self.conf = _Conf(conf or {})


def test_configured_folder_is_used():
    session = _Session(_Context("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ckpt"}))
    assert checkpoint_dir(session) == "hdfs:///shared/ckpt"


def test_working_folders_lie_under_the_checkpoint_folder(spark):
    folder = work_dir(spark, "audit")
    assert folder.startswith(f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens/audit-") and folder != work_dir(spark, "audit")


def test_existing_context_folder_wins():
    session = _Session(_Context("yarn", current="s3a://bucket/ckpt"))
    assert checkpoint_dir(session) == "s3a://bucket/ckpt"


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session(_Context("spark://master:7077")))


def test_local_run_gets_its_own_folder(tmp_path):
    session = _Session(_Context("local[2]"))
    folder = checkpoint_dir(session)
    assert folder and session.sparkContext.getCheckpointDir() == folder
