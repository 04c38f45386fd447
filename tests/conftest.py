import os
import tempfile

import pytest

from fraudlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "fraudlens-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="fraudlens-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def fraud_bundle(spark, sf001, tmp_path_factory):
    """Classifiers trained once on sf0.01 (a smaller forest keeps the suite quick)."""
    from fraudlens.plans.fraud import train_fraud
    out = str(tmp_path_factory.mktemp("fraud"))
    settings = {"Random Forest": {"trees": 20, "max_depth": 8}}
    return train_fraud(spark, sf001, out, settings=settings), out
