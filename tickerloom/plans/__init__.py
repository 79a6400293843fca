"""The five-stage study pipeline: four persisted tables, then training, evaluation and diagnostics."""
