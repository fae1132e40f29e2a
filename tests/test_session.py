"""Where jobs put the tables they write."""

import pytest

from trailscope.session import run_dir, shared_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None


class _ClusterSession:
    """Stands in for a cluster session that names no checkpoint folder."""

    conf = _Conf()
    sparkContext = _Context()


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError):
        shared_dir(_ClusterSession())


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark).rstrip("/")
    a, b = run_dir(spark, "trail"), run_dir(spark, "trail")
    assert a != b and a.startswith(base + "/") and b.startswith(base + "/")
