import tempfile

import pytest

from trendlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="trendlake-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="trendlake-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
