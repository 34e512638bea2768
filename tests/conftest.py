import os
import sys
import tempfile

# Dense reference calculations in the tests run beside the Spark JVM; a single BLAS thread
# keeps them from contending with it.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from trialspark.session import build_session

    scratch = tempfile.mkdtemp(prefix="trialspark-tests-")
    session = build_session("local[4]", "trialspark-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g",
                                   "spark.ui.showConsoleProgress": "false"})
    if (not session.conf.get("spark.checkpoint.dir", None)
            and session.sparkContext.getCheckpointDir() is None):
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
