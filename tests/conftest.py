"""Fixtures shared by all tests."""

import pytest

from tests.made_up_market import generate_synthetic_tables, write_tables
from tests.support import create_local_session
from tickerloom.columns import TIME_ORDER_COLUMNS
from tickerloom.learning.experiment import Experiment
from tickerloom.market import TableMarket
from tickerloom.storage import materialize


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory):
    """Return a directory containing a small synthetic market dataset."""
    return write_tables(tmp_path_factory.mktemp("market"), generate_synthetic_tables())


@pytest.fixture(scope="session")
def experiment(spark, market_dir):
    """Return a three-fold experiment over the synthetic market dataset."""
    return Experiment.over(materialize(TableMarket(spark, market_dir).dataset()))


@pytest.fixture(scope="session")
def dataset_frame(experiment):
    """Return the experiment's dataset as a pandas DataFrame, sorted chronologically."""
    return (
        experiment.rows.toArrow()
        .to_pandas()
        .sort_values(list(TIME_ORDER_COLUMNS), ignore_index=True)
    )
