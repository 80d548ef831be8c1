"""Test profiles, time series and feeds against hand-computed results on small synthetic data."""

import json
import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from riskloom.operators.profile import histograms
from riskloom.plans.payments.examples import FEATURES

MONTHS = list(pd.date_range("2020-01", periods=24, freq="MS").strftime("%B-%Y"))


def add_tweets(tables, *tweets: tuple) -> None:
    common_fields = {"kind": "tweet", "captured_at": datetime(2024, 1, 1)}
    tables.fill("social_captures", "capture_id target body", *tweets, **common_fields)


def add_payments(tables, columns: str, *rows: tuple) -> None:
    defaults = dict.fromkeys(["elapsed_seconds", *FEATURES], 0)
    payments = [
        defaults | dict(zip(columns.split(), row), payment_id=i)
        for i, row in enumerate(rows)
    ]
    tables.add("card_payments", payments)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    rows = [(0, 0, 7), (0, 4, 7), (0, 5, 7), (1, 10, 7), (1, None, None)]
    df = spark.createDataFrame(rows, "kind int, a int, b int")
    assert sorted(histograms(df, ["a", "b"], 2, ["kind"]).collect()) == [
        ("a", 0, 0, 5, 0, 2),
        ("a", 1, 5, 10, 0, 1),
        ("a", 1, 5, 10, 1, 1),
        ("b", 0, 7, 7, 0, 3),
        ("b", 0, 7, 7, 1, 1),
    ]


def add_reviews(tables, lexicon_rows: list[tuple], *texts: str) -> None:
    tables.fill("lookups", "list_name item weight long_desc", *lexicon_rows, lang="E")
    add_tweets(
        tables, *[(i, "x", json.dumps({"text": text})) for i, text in enumerate(texts)]
    )
