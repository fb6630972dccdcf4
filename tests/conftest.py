import pytest

from sprintlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("sprintlake-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
