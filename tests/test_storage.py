"""Scratch folders, the upsert table, CSV results, and the jobs that update stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_table, get_sql_reference_results, to_sorted_tuples
from tickerloom.columns import FEATURE_PERIOD
from tickerloom.concurrency import run_concurrently
from tickerloom.features.jobs import refresh_labels
from tickerloom.features.label_store import LabelStore
from tickerloom.features.labels import compute_forward_returns, with_labels
from tickerloom.panel.corrections import CorrectedPriceTable
from tickerloom.panel.jobs import load_prices
from tickerloom.sources.tables import read_table
from tickerloom.storage import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def make_stub_session(master, settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_a_cluster_must_name_its_shared_folder():
    assert (
        get_shared_folder(make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "/shared"}))
        == "/shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_stub_session("yarn", {}))


def test_a_scope_removes_its_own_scratch_tables_and_no_others(spark):
    def is_there(rows):
        return Path(rows.inputFiles()[0].removeprefix("file:")).exists()

    earlier = materialize(spark.range(1))
    with scratch_scope(spark):
        (inner,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        assert is_there(inner)
    assert is_there(earlier) and not is_there(inner)


def test_corrections_may_come_in_any_order_and_twice(spark, market_dir, tmp_path):
    store = CorrectedPriceTable(spark, str(tmp_path))
    store.start_from(load_prices(spark, market_dir))
    corrections = read_table(spark, market_dir, "price_corrections")
    for remainder in (1, 0, 1):
        store.merge(corrections.filter(col("correction_id") % 2 == remainder))
    expected = get_sql_reference_results(market_dir).table("upsert_price_corrections")
    assert_same_table(store.prices.read().toArrow(), expected)
    reasons = to_sorted_tuples(store.set_aside.read().select("reason"))
    assert reasons == [("no_date",), ("no_ticker",), ("outside_period",)]


def test_refreshed_labels_equal_a_rebuild_and_then_stand(spark, market_dir, tmp_path):
    assert not refresh_labels(spark, market_dir, str(tmp_path)).isEmpty()
    assert refresh_labels(spark, market_dir, str(tmp_path)).isEmpty()
    prices = (
        CorrectedPriceTable(spark, str(tmp_path))
        .prices.read()
        .filter(FEATURE_PERIOD.covers())
    )
    rebuilt = with_labels(materialize(compute_forward_returns(prices)))
    kept = LabelStore(spark, f"{tmp_path}/labels").table.read().select(*rebuilt.columns)
    assert_same_table(kept.toArrow(), rebuilt.toArrow())
