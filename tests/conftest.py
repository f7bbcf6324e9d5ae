"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from lexiloom.execution.session import RECOMMENDED_SETTINGS
from tests import samples
from tests.settings import changed_setting, large_input_paths

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def text_files(tmp_path_factory):
    """Write the sample dump and vector files and return their paths."""
    text_dir = tmp_path_factory.mktemp("text")
    (text_dir / "dump.txt").write_text(samples.DUMP, encoding="utf-8")
    (text_dir / "words.vec").write_text(samples.VECTORS, encoding="utf-8")
    return str(text_dir / "dump.txt"), str(text_dir / "words.vec")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    return partial(changed_setting, spark)


@pytest.fixture
def as_if_large(spark):
    with large_input_paths(spark):
        yield
