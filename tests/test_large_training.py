"""Tests for the large-dataset training path, where caching the training examples would fill the disk."""

from __future__ import annotations

import time
from functools import partial

import pytest

from paysieve.jobs import chain
from paysieve.ml import forest
from paysieve.schemas import FOREST
from tests.support import column, make_df, make_payment


@pytest.fixture(scope="module")
def ledger_rows():
    return [
        make_payment(n, amount=10.0 + n + 9000 * (n % 5 == 0), is_fraud=int(n % 5 == 0))
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def recipes():
    """Yield a small forest trainer forced onto the large-dataset path, with MLlib's caching classifier disabled."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "MAX_CACHED_EXAMPLES", 0)
        patch.delattr(forest, "RandomForestClassifier")
        yield {
            FOREST: partial(
                forest.ForestModel.fit, trees=2, max_depth=2, features_per_split=20
            )
        }


def test_pipeline_runs_with_uncached_forest_training(
    spark, ledger_rows, recipes, tmp_path
):
    review_df = chain.run_train_score_review(
        make_df(spark, "payments", ledger_rows), str(tmp_path), recipes
    )
    assert (
        review_df.filter("is_fraud = 1").select("model_used", "missed").collect()
        == [(FOREST, False)] * 40
    )
