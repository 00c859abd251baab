import pytest

from staylens.plans.risk_models import build_visit_experiment
from staylens.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import get_dataset_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which don't benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in generate_edge_case_tables()}
    )


@pytest.fixture(scope="session")
def visits(spark, medium_dir):
    """Return the provided dataset of 4,000 visits, split and preprocessed."""
    return build_visit_experiment(spark, medium_dir)


@pytest.fixture(scope="session")
def awkward_visits(spark, awkward_dir):
    return build_visit_experiment(spark, awkward_dir)
