"""Training and evaluation of the match-winner model, and the jobs that read its results.

``train_and_evaluate`` refreshes player statistics from the career table, builds matchups,
holds out a stratified 10%, runs the random search with 10-fold stratified CV, reports the
chosen parameters fold by fold, refits on all training rows, saves the model and scores the
holdout.

The budget comes from the session: ``courtside.search.candidates`` (default 1; the full search is
100), ``courtside.gbt.rounds`` (default 1,000) and ``courtside.training.rows`` (default 200,000), the
most rows a model is grown from.  Results are kept under the work folder, keyed by the input files and
the budget, so jobs that only need the trained model reuse it instead of training again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import FEATURES
from courtside.operators import model as ml
from courtside.operators.boosting import Trees
from courtside.operators.matchups import build_matchups
from courtside.operators.metrics import accuracy, classification_report, log_loss, roc_auc_value
from courtside.operators.split import stratified_folds, stratified_split
from courtside.operators.spread import spread
from courtside.plans.matches import load_clean_matches
from courtside.plans.roster import refreshed_roster
from courtside.sources.snapshots import _fs
from courtside.sources.storage import materialize, new_folder, work_dir
from courtside.sources.tables import read_player_table, table_path

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ("pos_weight", "cv_mean", "cv_2sd", "holdout_accuracy", "holdout_auc", "holdout_log_loss")]
)


@dataclass(frozen=True)
class Budget:
    candidates: int = 1
    rounds: int = ml.FULL_ROUNDS
    rows: int = 200_000

    @staticmethod
    def from_session(spark: SparkSession) -> "Budget":
        get = spark.conf.get
        return Budget(
            candidates=int(get("courtside.search.candidates", "1")),
            rounds=int(get("courtside.gbt.rounds", str(ml.FULL_ROUNDS))),
            rows=int(get("courtside.training.rows", "200000")),
        )


@dataclass
class Trained:
    path: str
    players: str
    model: Trees
    summary: DataFrame
    scores: DataFrame
    best: DataFrame
    cv: DataFrame
    curve: DataFrame
    holdout: DataFrame


def training_matchups(spark: SparkSession, folder: str, players: DataFrame | None = None) -> DataFrame:
    """Matchups over the player table refreshed from the career table; ``players`` is that table where it is at hand."""
    matchups, _ = build_matchups(load_clean_matches(spark, folder), players or refreshed_roster(spark, folder))
    return matchups


def split_matchups(matchups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows with fold, test rows), both materialised once for the many fits."""
    split = materialize(stratified_split(matchups))
    train = stratified_folds(split)
    test = split.filter(F.col("is_test"))
    return train, test


def train_and_evaluate_at(train: DataFrame, test: DataFrame, out: str, budget: Budget) -> Trained:
    """Search, report, save the best candidate's model to ``out/model`` and evaluate it on the holdout.

    ``train`` has a ``fold`` on every row.
    """
    spark = train.sparkSession
    n_train, n_test = train.count(), test.count()
    pos_weight = ml.positive_weight(train)
    folded = materialize(ml.with_weight(ml.bounded_training_rows(train, n_train, budget.rows), pos_weight))
    candidates = ml.sample_candidates(budget.candidates)
    trees = ml.grow_search(folded, min(n_train, budget.rows), candidates, budget.rounds, f"{out}/trees")
    per_fold = materialize(ml.fold_accuracies(train, n_train, trees, candidates))
    scores = ml.random_search(per_fold, candidates)
    best = ml.candidate_from_row(ml.best_candidate(scores).first())
    cv = ml.cv_report(per_fold, best.candidate)
    model = ml.fitted(trees, best.candidate)
    ml.save_model(spark, model, f"{out}/model")
    scored = materialize(ml.probability_of_a(model, spread(test)))
    print("holdout classification report")
    classification_report(scored).show(truncate=False)
    metrics = scored.agg(accuracy().alias("acc"), log_loss(scored).alias("ll")).first()
    cv_stats = cv.select("mean_accuracy", "two_sd").first()
    summary = spark.createDataFrame(
        [(n_train, n_test, float(pos_weight), float(cv_stats["mean_accuracy"]),
          float(cv_stats["two_sd"]), float(metrics["acc"]), float(roc_auc_value(scored)), float(metrics["ll"]))],
        SUMMARY_SCHEMA,
    )
    curve = ml.holdout_log_loss_curve(model, test)
    for name, df in (("summary", summary), ("scores", scores), ("cv", cv), ("curve", curve), ("holdout", scored)):
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return load_trained(spark, out)


def load_trained(spark: SparkSession, out: str) -> Trained:
    read = spark.read.parquet
    scores = read(f"{out}/scores")
    return Trained(
        path=f"{out}/model",
        players=f"{out}/players",
        model=ml.load_model(spark, f"{out}/model"),
        summary=read(f"{out}/summary"),
        scores=scores,
        best=ml.best_candidate(scores),
        cv=read(f"{out}/cv"),
        curve=read(f"{out}/curve"),
        holdout=read(f"{out}/holdout"),
    )


def input_key(spark: SparkSession, folder: str, budget: Budget) -> str:
    """Names the data files that a model comes from and the budget it was trained with."""
    parts: dict = {"budget": [budget.candidates, budget.rounds, budget.rows], "version": 4}
    for name in ("tour_matches", "lower_tier_matches", "roster"):
        fs, p = _fs(spark, table_path(folder, name))
        files = fs.listFiles(p, True)
        parts[name] = []
        while files.hasNext():
            st = files.next()
            parts[name].append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
        parts[name].sort()
    return hashlib.sha1(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:16]


def reuse_or_train(spark: SparkSession, out: str, train: Callable[[str], Trained]) -> Trained:
    """The result kept at ``out``, or that of ``train``, which writes into the folder it is given.

    Training writes into a private folder that is then renamed into place in one step, so
    concurrent jobs never see or overwrite a half-written model; a job that loses the race
    loads the winner's.
    """
    fs, done = _fs(spark, out)
    if fs.exists(done):
        return load_trained(spark, out)
    private = new_folder(spark, "training")
    train(private)
    _, src = _fs(spark, private)
    fs.mkdirs(done.getParent())
    if not fs.rename(src, done) and not fs.exists(done):
        raise RuntimeError(f"could not publish the trained model at {out}")
    return load_trained(spark, out)


def trained_model(spark: SparkSession, folder: str, budget: Budget | None = None) -> Trained:
    """The trained model of ``folder``: reused when the same inputs and budget were trained."""
    budget = budget or Budget.from_session(spark)

    def train(out: str) -> Trained:
        players = refreshed_roster(spark, folder)
        players.write.parquet(f"{out}/players")
        return train_and_evaluate_at(*split_matchups(training_matchups(spark, folder, players)), out, budget)

    return reuse_or_train(spark, f"{work_dir(spark)}/models/{input_key(spark, folder, budget)}", train)


def players_of_model(spark: SparkSession, trained: Trained) -> DataFrame:
    """The refreshed player table that the model of :func:`trained_model` was trained on, as kept beside it."""
    return read_player_table(spark, trained.players)


# ---------------------------------------------------------------- jobs (spark, folder)


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return trained_model(spark, folder).summary


def random_search(spark: SparkSession, folder: str) -> DataFrame:
    return trained_model(spark, folder).scores


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return trained_model(spark, folder).best


def cv_report(spark: SparkSession, folder: str) -> DataFrame:
    return trained_model(spark, folder).cv.select("fold", "val_rows", "accuracy", "mean_accuracy", "two_sd")


def log_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    return trained_model(spark, folder).curve


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows scored by the model fitted on the training rows only."""
    return trained_model(spark, folder).holdout.select("match_id", "target", "p", "prediction")


def score_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Every matchup over the refreshed player table scored by the trained model."""
    t = trained_model(spark, folder)
    matchups = training_matchups(spark, folder, players_of_model(spark, t)).select("match_id", "target", *FEATURES)
    return ml.probability_of_a(t.model, spread(matchups)).select(
        "match_id", "target", "p", "prediction"
    )


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model to one path, load it from the same path, score the holdout both ways.

    Both models score the same rows in one pass (the second transform runs on the output
    of the first), so no join is needed to line the scores up.
    """
    t = trained_model(spark, folder)
    path = ml.save_model(spark, t.model, new_folder(spark, "model_copy"))
    loaded = ml.load_model(spark, path)
    first = ml.probability_of_a(t.model, spread(t.holdout)).withColumnRenamed("p", "p_saved").drop("prediction")
    second = ml.probability_of_a(loaded, first)
    return second.select("match_id", "p_saved", F.col("p").alias("p_loaded"))
