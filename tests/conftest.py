import os
from contextlib import contextmanager
from datetime import date

import hypothesis
import pytest

from tests.awkward_tables import EdgeCaseTables, write_table
from tests.brute_force.expected import ExpectedResults
from tests.support import limit_settings
from ticketloom.runtime import build_session
from ticketloom.schemas import SCHEMAS

# Disable deadlines: lazy imports slow down the first example, and these tests don't measure speed.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Provide the sample tables and their expected query results."""
    return ExpectedResults(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Provide small tables of dirty, skewed data and their expected query results."""
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=1).write(data_dir)
    return ExpectedResults(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Provide empty tables, except for the one allowlist file that ingestion requires."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    write_table(
        data_dir, "allowlist_files", [(1, "team", date(2026, 1, 1), "VIN: A\n1. 7")]
    )
    return ExpectedResults(data_dir)


@pytest.fixture
def limits(spark):
    """Temporarily lower size limits so that small inputs exercise the large-input code paths."""

    @contextmanager
    def override_limits(**overrides):
        settings = limit_settings(overrides)
        for setting in settings.items():
            spark.conf.set(*setting)
        try:
            yield
        finally:
            for name in settings:
                spark.conf.unset(name)

    return override_limits


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's formatted query plan."""

    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan
