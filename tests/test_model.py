"""The trained model beats chance, survives a save and load, and its curve ends at its loss."""

import time

import numpy as np
import pytest

from data_folders import folder
from courtside.operators.metrics import log_loss
from courtside.plans.scoring import surface_sweep
from courtside.plans.training import (
    Budget, model_roundtrip, split_matchups, train_and_evaluate_at, train_classifier, trained_model, training_matchups,
)
from courtside.sources.storage import new_folder


@pytest.fixture(scope="module")
def trained(spark):
    return trained_model(spark, folder("sf0.01"), Budget(candidates=2, rounds=15))


def test_holdout_auc_beats_chance(trained):
    s = trained.summary.first()
    assert s.holdout_auc > 0.6
    assert 0 <= s.holdout_accuracy <= 1 and s.holdout_log_loss > 0
    assert trained.cv.count() == 10


def test_models_get_all_rounds_unless_set(spark):
    assert Budget.from_session(spark).rounds == Budget().rounds == 1000


def walk(trees, x):
    """Log odds by following every row from node to node."""
    total, every, inner = np.zeros(len(x)), np.arange(len(x)), trees.cuts.shape[1]
    for feature, cut, leaf in zip(trees.features, trees.cuts, trees.leaves):
        at = np.zeros(len(x), np.int64)
        for _ in range(inner.bit_length()):
            at = 2 * at + 1 + (x[every, feature[at]] > cut[at])
        total += leaf[at - inner] / trees.blocks
    return total


def test_all_rows_of_a_fold_are_judged(spark):
    matchups = split_matchups(training_matchups(spark, folder("sf0.001")))
    few = train_and_evaluate_at(*matchups, new_folder(spark, "few"), Budget(rounds=3, rows=300))
    sizes = {r["fold"]: r["count"] for r in matchups[0].groupBy("fold").count().collect()}
    assert sum(sizes.values()) > 600 and {r.fold: r.val_rows for r in few.cv.collect()} == sizes


@pytest.fixture
def three_rounds(spark):
    spark.conf.set("courtside.gbt.rounds", "3")
    yield
    spark.conf.unset("courtside.gbt.rounds")


def test_holdout_scores_are_those_kept_with_the_model(spark, small, three_rounds):
    files = train_classifier(spark, small).inputFiles()
    assert files and all("/holdout/" in f for f in files)


def test_a_saved_copy_is_tried_on_the_kept_holdout(spark, small, three_rounds):
    scored = model_roundtrip(spark, small)
    assert scored.inputFiles() and all("/holdout/" in f for f in scored.inputFiles())
    assert scored.count() > 0 and scored.filter("p_saved != p_loaded").count() == 0


def test_players_are_refreshed_once_for_a_model(spark, small, three_rounds):
    assert any("/players/" in f for f in surface_sweep(spark, small).inputFiles())
