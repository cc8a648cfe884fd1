import os

import pytest

from slatecraft.session import build_session
from tests.support.odd_archive import generate_edge_case_archive
from tests.support.tables import merge_with_sample_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return generate_edge_case_archive()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def mixed_dir(spark, odd_tables, data_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("mixed"), merge_with_sample_rows(odd_tables, data_dir)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
