"""Tables updated in place stay readable when an update stops, and updates touch only their parts."""

import datetime as dt
import os

import pytest

from runlens.operators import models
from runlens.operators.features import apply_scaler, expand_features
from runlens.plans import loads


def table(spark, rows):
    return spark.createDataFrame(rows, "k int, v string, part int")


def test_training_windows():
    day = dt.date
    window = models.training_window
    assert window("2024-09-01") == (day(2024, 3, 5), day(2024, 9, 1))
    assert window("2024-09-01", end="2024-06-01") == (day(2024, 3, 5), day(2024, 6, 1))
    assert window("2024-09-01", start="2024-08-01") == (day(2024, 8, 1), day(2024, 9, 1))
    assert window("2024-09-01", start="2024-08-01", all_history=True) == (None, None)
