"""Cross-validation folds, classifiers, baselines and model explainability."""
