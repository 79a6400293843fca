"""The training stage: compare models with baselines on each fold and write the results.

In the results directory, ``metrics``, ``summary`` and ``backtest`` are CSV files per target. The
last fold's diagnostics are Parquet tables under ``diagnostics``, ready for plotting.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.columns import MAIN_TARGET, TARGETS
from tickerloom.concurrency import run_once, run_concurrently
from tickerloom.evaluation import curves
from tickerloom.evaluation.backtest import pooled_backtest
from tickerloom.evaluation.confusion import class_report, confusion_cells
from tickerloom.evaluation.metrics import METRICS, evaluate
from tickerloom.evaluation.publishing import publish_results
from tickerloom.evaluation.scored import MODEL_FOLD_KEY
from tickerloom.learning import shapley
from tickerloom.learning.baselines import BASELINES, score_baselines
from tickerloom.learning.estimators import Classifier, as_learner
from tickerloom.learning.experiment import Experiment
from tickerloom.learning.folds import N_FOLDS, summarize_fold_ranges
from tickerloom.learning.importance import gain_importance, shuffle_importance
from tickerloom.learning.learning_curve import learning_curves
from tickerloom.learning.logistic import Logistic
from tickerloom.learning.time_order import QUICK_RUN_ROWS
from tickerloom.learning.trees import Boosted, Forest
from tickerloom.learning.trials import FittedModel, score_fits
from tickerloom.storage import write_table

log = logging.getLogger(__name__)

FitTask = Callable[[], list[FittedModel]]


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run: the models, input rows and diagnostics.

    ``learners`` may be MLlib estimators. ``probe`` enables their learning curves and permutation
    importance. The ``boosted`` model, if set, is used for the evaluation curves, the backtest and,
    when ``shapley`` is enabled, the Shapley tables.
    """

    name: str
    targets: Sequence[str] = TARGETS
    n_folds: int = N_FOLDS
    latest_rows: int | None = None
    learners: Sequence[Classifier] = (Logistic(), Forest())
    boosted: Boosted | None = Boosted()
    probe: bool = True
    shapley: bool = False

    def __post_init__(self) -> None:
        # Results are grouped by model name, so models sharing a name would be evaluated as one.
        names = [
            *(as_learner(learner).name for learner in self.all_learners),
            *BASELINES,
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"more than one model is named {', '.join(duplicates)}")

    @property
    def all_learners(self) -> list[Classifier]:
        """The configured learners, followed by the boosted learner if set."""
        return [*self.learners, *([self.boosted] if self.boosted else [])]


FULL = TrainingSettings("full")
SINGLE_TARGET = TrainingSettings("single_target", targets=(MAIN_TARGET,))
FAST = TrainingSettings(
    "fast",
    (MAIN_TARGET,),
    n_folds=2,
    latest_rows=QUICK_RUN_ROWS,
    boosted=None,
    probe=False,
)


def run_training(
    dataset: DataFrame, output_dir: str, settings: TrainingSettings = FULL
) -> dict[str, DataFrame]:
    """Train and evaluate on a materialized dataset; return the CSV results, read back, by name.

    Boosting runs hundreds of short sequential jobs, so diagnostics for the other models run
    concurrently to use the idle capacity.
    """
    experiment = Experiment.over(dataset, settings.n_folds, settings.latest_rows)
    fit_tasks = [
        run_once(partial(experiment.fit, learner, settings.targets))
        for learner in settings.all_learners
    ]
    tasks = [partial(_fit_and_report, experiment, fit_tasks, output_dir, settings)]
    if settings.probe:
        importance_fit_tasks = fit_tasks[: len(settings.learners)]
        tasks.append(partial(_write_learning_curves, experiment, output_dir, settings))
        tasks.append(
            partial(
                _write_permutation_importance,
                experiment,
                importance_fit_tasks,
                output_dir,
            )
        )
    return run_concurrently(dataset.sparkSession, tasks)[0]


def _run_fit_tasks(
    experiment: Experiment, fitting: Sequence[FitTask]
) -> list[FittedModel]:
    return [
        fit
        for task_fits in run_concurrently(experiment.rows.sparkSession, fitting)
        for fit in task_fits
    ]


def _fit_and_report(
    experiment: Experiment,
    fitting: Sequence[FitTask],
    output_dir: str,
    settings: TrainingSettings,
) -> dict[str, DataFrame]:
    fold_ranges = write_table(
        summarize_fold_ranges(experiment.rows, experiment.folds), f"{output_dir}/folds"
    )
    learners = settings.all_learners
    log.info("fitting %s", ", ".join(as_learner(learner).name for learner in learners))
    fits = _run_fit_tasks(experiment, fitting)

    baseline_scores = score_baselines(experiment.held_out(), settings.targets)
    model_scores = score_fits(experiment.rows, fits).select(*baseline_scores.columns)
    scores = write_table(
        model_scores.unionByName(baseline_scores), f"{output_dir}/scores"
    )
    last_fold_scores = model_scores.filter(col("fold") == experiment.last_fold.number)
    last_fold_fits = [fit for fit in fits if fit.fold == experiment.last_fold]

    backtest = (
        pooled_backtest(_filter_boosted_scores(last_fold_scores))
        if settings.boosted
        else None
    )
    results = publish_results(
        output_dir, _metrics_with_sizes(scores, fold_ranges), backtest
    )
    log.info("metrics written to %s", output_dir)

    diagnostics = {
        "classification_report": lambda: class_report(scores),
        "confusion_matrix": lambda: confusion_cells(last_fold_scores),
    }
    if settings.boosted:
        diagnostics |= _boosted_diagnostics(
            experiment, last_fold_fits, last_fold_scores, settings
        )
    _write_tables(experiment, diagnostics, f"{output_dir}/diagnostics")
    return results


def _metrics_with_sizes(scores: DataFrame, spans: DataFrame) -> DataFrame:
    train_sizes = spans.filter(col("fold_role") == "train").selectExpr(
        "fold", "n_rows AS n_train"
    )
    metrics = evaluate(scores).join(train_sizes, "fold")
    return metrics.select(
        *MODEL_FOLD_KEY, "n_train", col("n_rows").alias("n_test"), *METRICS
    )


def _filter_boosted_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(col("model_name") == Boosted.name)


def _write_learning_curves(
    experiment: Experiment, output_dir: str, settings: TrainingSettings
) -> None:
    train_df = experiment.rows.filter(experiment.last_fold.train)
    curve_points = learning_curves(train_df, settings.learners, settings.targets)
    write_table(curve_points, f"{output_dir}/diagnostics/learning_curve")


def _write_permutation_importance(
    experiment: Experiment, fitting: Sequence[FitTask], output_dir: str
) -> None:
    last_fold_fits = [
        fit
        for fit in _run_fit_tasks(experiment, fitting)
        if fit.fold == experiment.last_fold
    ]
    non_boosted_fits = [fit for fit in last_fold_fits if fit.model_name != Boosted.name]
    tables = {
        "permutation_importance": partial(
            shuffle_importance, experiment.rows, non_boosted_fits
        )
    }
    _write_tables(experiment, tables, f"{output_dir}/diagnostics")


def _boosted_diagnostics(
    experiment: Experiment,
    fits: Sequence[FittedModel],
    scores: DataFrame,
    settings: TrainingSettings,
) -> dict[str, Callable[[], DataFrame]]:
    boosted_fits = [fit for fit in fits if fit.model_name == Boosted.name]
    boosted_scores = _filter_boosted_scores(scores)
    tables = {
        "tree_importance": lambda: gain_importance(scores.sparkSession, boosted_fits),
        "roc_curve": lambda: curves.roc_points(boosted_scores),
        "precision_recall_curve": lambda: curves.precision_recall_points(
            boosted_scores
        ),
        "precision_at_k_curve": lambda: curves.precision_by_percent(boosted_scores),
    }
    if settings.shapley:
        shapley_values = shapley.explain_fits(experiment.rows, boosted_fits)
        features = experiment.features
        tables |= {
            "shapley_contributions": lambda: shapley.contribution_rows(
                shapley_values, features
            ),
            "shapley_importance": lambda: shapley.contribution_importance(
                shapley_values, features
            ),
            "shapley_dependence": lambda: shapley.contribution_dependence(
                shapley_values, features
            ),
        }
    return tables


def _write_tables(
    experiment: Experiment,
    tables: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> None:
    def write(name: str) -> None:
        write_table(tables[name](), f"{output_dir}/{name}")
        log.info("%s written", name)

    run_concurrently(
        experiment.rows.sparkSession, [partial(write, name) for name in tables]
    )
