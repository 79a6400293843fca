"""Deterministic uniform sampling with an exact sample size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.numeric import deterministic_uniform
from tickerloom.operators.ordering import number_rows

SPARE_DEVIATIONS = 6


def sample_exact(
    rows: DataFrame, identity: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest seeded hash of their ``identity`` columns. Only rows below a
    conservative threshold are sorted, falling back to a full sort if that leaves too few.
    """
    n_rows = rows.count()
    if n_rows <= size:
        return rows
    random_key = deterministic_uniform(seed, *identity)
    prefiltered = rows.filter(
        random_key < (size + SPARE_DEVIATIONS * math.sqrt(size)) / n_rows
    )
    candidates = prefiltered if prefiltered.count() >= size else rows
    sampled = number_rows(candidates, [random_key, *identity]).filter(
        col("position") <= size
    )
    return sampled.select(*rows.columns)
