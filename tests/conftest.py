import os
from pathlib import Path

import pytest

from casetrack.session import build_session
from tests.deliveries import write_delivery, write_dirty_delivery, write_small_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={tmp_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small data: disable auto-broadcast and salt hot keys."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("casetrack.operators.joins.MIN_PART_ROWS", 5)


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample deliveries `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_delivery(tmp_path_factory):
    return write_small_delivery(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def dirty_delivery(tmp_path_factory):
    return write_dirty_delivery(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_delivery(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("empty"))
