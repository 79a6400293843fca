"""Properties of the physical plans that matter on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col

from tickerloom.evaluation import jobs as evaluation
from tickerloom.features import jobs as features
from tickerloom.features.dataset import build_ml_dataset
from tickerloom.market import TableMarket
from tickerloom.operators.bands import with_bands
from tickerloom.panel.jobs import load_pit_attributes


@pytest.fixture
def plan_of(spark, capsys):
    """The plan that a DataFrame gets when no table is small enough to broadcast."""

    def explain(rows):
        rows.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        features.outperformer_labels,
        features.member_labels,
        features.global_ranks,
        features.daily_peer_features,
        evaluation.fold_metrics,
        evaluation.roc_curve,
        evaluation.precision_at_k_curve,
    ],
    ids=lambda job: job.__name__,
)
def test_ranking_never_gathers_rows_in_one_task(spark, market_dir, plan_of, job):
    plan = plan_of(job(spark, market_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )


def test_an_indicator_reads_four_columns_of_its_period(spark, market_dir, plan_of):
    plan = plan_of(features.rolling_volatility(spark, market_dir))
    assert (
        "struct<line_no:bigint,trade_date:date,ticker:string,adj_close:double>" in plan
    )
    assert "GreaterThanOrEqual(trade_date,2018-01-01)" in plan
    assert "partial_max_by" in plan


def test_features_and_labels_share_one_shuffle(spark, market_dir, plan_of, monkeypatch):
    panel = TableMarket(spark, market_dir).feature_panel()
    with monkeypatch.context() as patch:
        stored, writer_of = [], type(panel).write.fget
        patch.setattr(
            type(panel),
            "write",
            property(lambda it: stored.append(it) or writer_of(it)),
        )
        dataset = build_ml_dataset(panel)
    plans = [plan_of(rows) for rows in (*stored, dataset)]
    (outcomes,) = [plan for plan in plans if re.search(r"lead\(_known#\d+, 5,", plan)]
    assert count_plan_nodes(outcomes, "Exchange") == 1
    # This shuffle is of the company profiles; the broadcast is of one row per date.
    assert (
        count_plan_nodes(plans[-1], "Exchange") == 1 and "Bucketed: true" in plans[-1]
    )
    assert count_plan_nodes(plans[-1], "BroadcastExchange") == 1
    assert count_plan_nodes(plans[-1], "MapInArrow") == 1
    assert not spark.catalog.listTables()


def test_a_csv_line_is_split_once(spark, market_dir, plan_of):
    assert (
        plan_of(load_pit_attributes(spark, market_dir)).count("regexp_extract_all") == 1
    )


def test_a_filter_on_bands_does_not_multiply_the_search(spark, plan_of):
    banded = with_bands(spark.range(100_000), "id", "sequence(0, 65532, 2)", 32_767)
    one_band = banded.filter(col("band") == 2 * 12_345)
    assert [row.id for row in one_band.collect()] == [2 * 12_345 - 1]
    assert plan_of(one_band).count("if (") < 100
