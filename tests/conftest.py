import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pagetide import session

    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = session.build(
        "local[8]",
        app="pagetide-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": os.path.join(checkpoints, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()
