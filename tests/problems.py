"""Made-up classification problems in the layout of the feature table."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketloom.kernels.samples import Sample
from tests.brute_force import FEATURE_COLUMNS


def make_circle_dataset(size: int, seed: int) -> pd.DataFrame:
    """Rows labelled by whether they lie outside a circle, which no straight line can learn."""
    x = np.random.default_rng(seed).normal(0, 0.05, (size, 3))
    rows = pd.DataFrame(x, columns=FEATURE_COLUMNS)
    return rows.assign(
        asset_id=rows.index % 7,
        bar_date=[date(2000, 1, 1) + timedelta(days=at // 7) for at in rows.index],
        label=(np.hypot(x[:, 0], x[:, 1]) > 0.06).astype("int32"),
    )


def make_noisy_linear_dataset(size: int, seed: int) -> pd.DataFrame:
    """Rows whose log-odds of label 1 are 80 times their moving average."""
    rows = make_circle_dataset(size, seed)
    noise = np.random.default_rng(seed + 1).logistic(size=size)
    return rows.assign(label=(80 * rows.moving_avg > noise).astype("int32"))


def assign_folds(rows: pd.DataFrame, folds: int) -> pd.DataFrame:
    """Deal the rows into folds in turn."""
    return rows.assign(fold=(rows.index % folds).astype("int32"))


def make_sample(rows: pd.DataFrame, folds: int = 1) -> Sample:
    """Return `in_folds` as a task would hold it."""
    return Sample(
        rows[FEATURE_COLUMNS].to_numpy(),
        rows.label.to_numpy(),
        np.arange(len(rows)) % folds,
    )


def compute_accuracy(scored: DataFrame) -> float:
    """Return the share of right predictions."""
    return scored.selectExpr("avg(int(prediction = label))").first()[0]
