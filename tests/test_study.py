"""The five-stage study: resuming, what training writes, and the command line."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from tests.support import to_sorted_tuples
from tickerloom import cli
from tickerloom.learning.trees import Boosted, Forest

DIAGNOSTICS = {
    "classification_report": {
        "logistic",
        "forest",
        "boosted",
        "random",
        "momentum",
        "buy_hold",
    },
    "confusion_matrix": {"logistic", "forest", "boosted"},
    "learning_curve": {"logistic", "forest"},
    "permutation_importance": {"logistic", "forest"},
    "tree_importance": {"boosted"},
    "roc_curve": {"boosted"},
    "precision_recall_curve": {"boosted"},
    "precision_at_k_curve": {"boosted"},
    "shapley_contributions": {"boosted"},
    "shapley_importance": {"boosted"},
    "shapley_dependence": {"boosted"},
}


def list_subdirectories(folder):
    return {path.name for path in folder.iterdir() if path.is_dir()}


def test_the_fast_run_from_the_command_line(spark, market_dir, tmp_path, capsys):
    arguments = ["--tables", market_dir, "--work-dir", str(tmp_path)]
    cli.main([*arguments, "--stage", "data"])
    assert list_subdirectories(tmp_path) == {"raw_panel"}

    cli.main([*arguments, "--fast", "--shapley"])
    printed = capsys.readouterr().out
    assert "forest" in printed and "boosted" not in printed
    folder = tmp_path / "results" / "fast"
    assert "backtest" not in list_subdirectories(folder)
    assert list_subdirectories(folder / "diagnostics") == {
        "classification_report",
        "confusion_matrix",
    }
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder}/scores").select("fold").distinct()
    ) == [(1,), (2,)]


def test_a_saved_pipeline_joins_a_study_from_the_command_line(
    spark, experiment, tmp_path
):
    Pipeline(stages=[DecisionTreeClassifier(maxDepth=2)]).save(f"{tmp_path}/mine")
    experiment.rows.write.parquet(f"{tmp_path}/ml_dataset")
    arguments = [
        "--tables",
        str(tmp_path),
        "--work-dir",
        str(tmp_path),
        "--stage",
        "train",
    ]
    cli.main([*arguments, "--fast", "--classifier", "small_tree", f"{tmp_path}/mine"])
    metrics = spark.read.csv(f"{tmp_path}/results/fast/metrics", header=True)
    areas = [
        float(row.roc_auc)
        for row in metrics.filter("model_name = 'small_tree'").collect()
    ]
    assert len(areas) == 2 and min(areas) > 0.65
