"""Score newly delivered offers with a model that earlier offers trained.

Training and scoring are separate runs that share only the saved model, so the
feed can't influence it, and one model scores any number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import features, trees
from offerlens.operators import offers as ops
from offerlens.plans import model_jobs
from offerlens.plans.ingest_jobs import ingest_lines
from offerlens.schema import BEST_OFFER_KEY, HASHED_FEATURES
from offerlens.session import materialize, new_work_dir
from offerlens.sources.tables import read_csv_lines


def train_code_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Fit the depth-5 tree for the best discount code on all landed offers and save it at ``path``."""
    rows = materialize(model_jobs.hashed_features(spark, data_dir), f"{path}-rows")
    model = trees.fit_tree(rows, HASHED_FEATURES, model_jobs.SHALLOW_TREE_DEPTH, model_jobs.SHALLOW_TREE_BINS, model_jobs.SEED)
    return trees.save_model(model, path)


def score_lines(lines: DataFrame, model_path: str, work: str) -> DataFrame:
    """The best offer of every stay in delivered CSV ``lines``, with the code that the saved model predicts.

    Invalid lines go to ``quarantine`` below ``work`` with a reason, the scored stays to ``scored``.
    """
    offers, _ = ingest_lines(lines, work)
    stays = features.hashed_features(ops.best_offers(ops.enrich(offers)), keep=["discount_diff"])
    scored = trees.apply_model(trees.load_tree(model_path), stays, HASHED_FEATURES, [*BEST_OFFER_KEY, "discount_diff", "label"])
    return materialize(scored.drop("probability"), f"{work}/scored")


def score_feed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the landed offers, then predict the best code of every stay in the CSV feed."""
    work = new_work_dir(spark, "score_feed")
    model = train_code_model(spark, data_dir, f"{work}/model")
    return score_lines(read_csv_lines(spark, data_dir), model, f"{work}/feed")
