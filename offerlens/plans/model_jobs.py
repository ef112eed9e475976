"""Feature, split and model jobs: predict the best discount code.

Two classifier jobs mirror the project's steps:

* ordinal: best offers -> rank-encoded features (fitted before the split)
  -> exact 30% hold-out -> Gaussian Naive Bayes and a deep entropy tree
  -> confusion matrices, class rates and ROC curves per model;
* hashed: best offers -> hash/epoch features -> one weighted 70/30 split
  -> depth-5 entropy tree (32 bins) and multinomial Naive Bayes -> test
  error and accuracy, plus the tree as a node table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import features as feat
from offerlens.operators import naive_bayes as nb
from offerlens.operators import deep_trees, sampling, trees
from offerlens.operators.metrics import class_rates, scorecard
from offerlens.plans.evaluation_jobs import evaluate
from offerlens.plans.offer_jobs import best_offer_table
from offerlens.schema import BEST_OFFER_KEY, BEST_OFFER_SCHEMA, HASHED_FEATURES, ORDINAL_FEATURES
from offerlens.session import materialize, new_work_dir
from offerlens.sources.files import read_csv, write_csv
from offerlens.sources.tables import read_offers

KEY = BEST_OFFER_KEY
SEED = 42
SHALLOW_TREE_DEPTH = 5
SHALLOW_TREE_BINS = 32


def hotel_name_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct hotel name: the byte-literal text and its 64-bit hash as a double."""
    return feat.hotel_hashes(read_offers(spark, data_dir, ["hotel_name"]))


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the five hashed-classifier features per model row."""
    return feat.hashed_features(best_offer_table(spark, data_dir))


def ordinal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and five rank-encoded features per model row."""
    return feat.ordinal_features(best_offer_table(spark, data_dir))


def _model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.model_rows(best_offer_table(spark, data_dir)).select(*KEY, "label")


def split_exact(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = SEED) -> DataFrame:
    """Exactly ceil(0.3 n) model rows in the test set, chosen by a seeded hash of the key."""
    return sampling.split_exact(_model_keys(spark, data_dir), KEY, test_share, seed).select(*KEY, "is_test")


def split_weighted(spark: SparkSession, data_dir: str, train_weight: float = 0.7, seed: int = SEED) -> DataFrame:
    """Independent 70/30 draw per model row, decided by a seeded hash of the key."""
    return sampling.split_weighted(_model_keys(spark, data_dir), KEY, train_weight, seed).select(*KEY, "is_train")


# ---------------------------------------------------------------- Naive Bayes


def _ordinal_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Ordinal features written once under the work folder and read back."""
    return materialize(
        feat.ordinal_features(best_offer_table(spark, data_dir)), new_work_dir(spark, name)
    )


def gaussian_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-class feature means and variances over all ordinal rows."""
    return nb.fit_gaussian(_ordinal_table(spark, data_dir, "ordinal"), ORDINAL_FEATURES)


def _gaussian_all(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _ordinal_table(spark, data_dir, "ordinal")
    model = nb.fit_gaussian(rows, ORDINAL_FEATURES)
    return nb.predict(rows, nb.gaussian_scores(model, ORDINAL_FEATURES), [*KEY, "label"])


def gaussian_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted code per model row from the Gaussian model fitted on all rows."""
    return _gaussian_all(spark, data_dir).select(*KEY, "label", "prediction")


def gaussian_nb_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model row and class present in the labels: the class probability."""
    rows = _ordinal_table(spark, data_dir, "ordinal")
    model = nb.fit_gaussian(rows, ORDINAL_FEATURES)
    rows, probs = nb.with_probabilities(rows, nb.gaussian_scores(model, ORDINAL_FEATURES))
    entries = F.array(*[F.struct(F.lit(c).alias("code"), p.alias("probability")) for c, p in probs.items()])
    return rows.select(*KEY, "label", F.explode(entries).alias("_e")).select(
        *KEY, "label", F.col("_e.code").cast("int").alias("code"), F.col("_e.probability").alias("probability")
    )


def multinomial_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial Naive Bayes parameters (smoothing 1) over all ordinal rows."""
    return nb.fit_multinomial(_ordinal_table(spark, data_dir, "ordinal"), ORDINAL_FEATURES)


def multinomial_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted code and its probability per model row, multinomial model on all rows."""
    rows = _ordinal_table(spark, data_dir, "ordinal")
    model = nb.fit_multinomial(rows, ORDINAL_FEATURES)
    scores = nb.multinomial_scores(model, ORDINAL_FEATURES)
    out = nb.predict(rows, scores, [*KEY, "label"])
    return out.select(
        *KEY, "label", "prediction", F.element_at("probability", F.col("prediction")).alias("probability")
    )


# ------------------------------------------------------------------- hashed


def _hashed_split(spark: SparkSession, best: DataFrame, work: str, weight: float = 0.7, seed: int = SEED) -> DataFrame:
    rows = feat.hashed_features(best)
    return materialize(sampling.split_weighted(rows, KEY, weight, seed), f"{work}/hashed_split")


def _shallow_tree(split: DataFrame):
    train = split.where(F.col("is_train"))
    return trees.fit_tree(train, HASHED_FEATURES, SHALLOW_TREE_DEPTH, SHALLOW_TREE_BINS, SEED)


def tree_shallow_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5, 32-bin entropy tree on hashed features; predictions for test rows."""
    work = new_work_dir(spark, "tree_shallow")
    split = _hashed_split(spark, best_offer_table(spark, data_dir), work)
    model = _shallow_tree(split)
    test = split.where(~F.col("is_train"))
    return trees.apply_model(model, test, HASHED_FEATURES, [*KEY, "label"]).select(*KEY, "label", "prediction")


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth-5 hashed tree as a node table, saved beside the model."""
    work = new_work_dir(spark, "tree_rules")
    split = _hashed_split(spark, best_offer_table(spark, data_dir), work)
    model = _shallow_tree(split)
    return trees.tree_nodes(spark, model, HASHED_FEATURES, f"{work}/tree")


def _multinomial_on(split: DataFrame, features) -> DataFrame:
    train = split.where(F.col("is_train"))
    model = nb.fit_multinomial(train, features)
    return nb.predict(split.where(~F.col("is_train")), nb.multinomial_scores(model, features), [*KEY, "label"])


def multinomial_nb_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial Naive Bayes (smoothing 1) on the hashed features, scored by
    accuracy on the 30% hold-out of the weighted split."""
    work = new_work_dir(spark, "multinomial_hashed")
    split = _hashed_split(spark, best_offer_table(spark, data_dir), work)
    predicted = _multinomial_on(split, HASHED_FEATURES)
    return predicted.agg(
        F.lit("multinomial_nb").alias("model_name"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def logistic_regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression on both epochs and lead days, 60/40 split (seed 3)."""
    work = new_work_dir(spark, "logistic")
    split = _hashed_split(spark, best_offer_table(spark, data_dir), work, weight=0.6, seed=3)
    train = split.where(F.col("is_train"))
    labels = sorted(r[0] for r in train.select("label").distinct().collect())
    features = ["snapshot_epoch", "checkin_epoch", "day_diff"]
    model, labels = trees.fit_logistic(train, features, labels)
    return trees.apply_logistic(model, labels, split.where(~F.col("is_train")), features, [*KEY, "label"])


# ------------------------------------------------------------------ ordinal


def _ordinal_split(rows: DataFrame, work: str) -> DataFrame:
    return materialize(sampling.split_exact(rows, KEY, 0.3, SEED), f"{work}/ordinal_split")


def _deep_tree_scored(split: DataFrame, work: str) -> tuple[list[int], DataFrame]:
    """The training labels, and the test rows as the tree grown on the others scores them."""
    tree = deep_trees.fit(split.where(~F.col("is_test")), ORDINAL_FEATURES, f"{work}/tree")
    return tree.labels, tree.apply(split.where(F.col("is_test")), [*KEY, "label"], f"{work}/tree_scores")


def tree_deep_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy tree grown until its leaves are pure on the ordinal training split; predictions for test rows."""
    work = new_work_dir(spark, "tree_deep")
    _, scored = _deep_tree_scored(_ordinal_split(_ordinal_table(spark, data_dir, "ordinal"), work), work)
    return scored.select(*KEY, "label", "prediction")


def tree_deep_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same tree's score of every training label for every test row."""
    work = new_work_dir(spark, "tree_deep_scores")
    labels, scored = _deep_tree_scored(_ordinal_split(_ordinal_table(spark, data_dir, "ordinal"), work), work)
    codes = F.array(*[F.lit(c) for c in labels])
    scores = scored.select(*KEY, "label", F.explode(F.arrays_zip(codes.alias("code"), F.col("shares").alias("probability"))).alias("s"))
    return scores.select(*KEY, "label", F.col("s.code").alias("code"), F.col("s.probability").alias("probability"))


def _by_code(labels: list[int]) -> Column:
    """``shares`` as scores of codes 1 to the largest label, 0 for codes that no training row has."""
    known = {c: i for i, c in enumerate(labels)}
    return F.array(*[F.get("shares", F.lit(known[c])) if c in known else F.lit(0.0) for c in range(1, max(labels) + 1)])


def classify_ordinal(best: DataFrame, work: str) -> DataFrame:
    """Ordinal features, exact split, Gaussian NB and deep tree over a best-offers
    table; writes predictions and the evaluation under ``work``."""
    rows = materialize(feat.ordinal_features(best), f"{work}/ordinal_features")
    split = _ordinal_split(rows, work)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))

    gauss = nb.fit_gaussian(train, ORDINAL_FEATURES)
    gauss_scored = nb.predict(test, nb.gaussian_scores(gauss, ORDINAL_FEATURES), [*KEY, "label"])
    labels, tree_scored = _deep_tree_scored(split, work)
    tree_scored = tree_scored.withColumn("probability", _by_code(labels)).drop("shares")

    scored = gauss_scored.select(F.lit("gaussian_nb").alias("model_name"), "*").unionByName(
        tree_scored.select(F.lit("entropy_tree").alias("model_name"), "*")
    )
    scored = materialize(scored.withColumn("row_id", F.xxhash64(*KEY)), f"{work}/predictions")
    evaluate(scored, f"{work}/evaluation")
    rates = class_rates(scored)
    card = scorecard(scored).select("model_name", "accuracy_pct", "macro_precision_pct")
    return rates.join(card, "model_name")


def classify_best_code_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first classification job, reported per model and class."""
    work = new_work_dir(spark, "classify_ordinal")
    best_path = write_csv(best_offer_table(spark, data_dir), f"{work}/best_offers")
    return classify_ordinal(read_csv(spark, best_path, BEST_OFFER_SCHEMA), work)


def classify_hashed(best: DataFrame, work: str) -> DataFrame:
    """Hashed features, one weighted split, depth-5 tree and multinomial NB over a
    best-offers table; writes the tree's node table and predictions under ``work``."""
    spark = best.sparkSession
    split = _hashed_split(spark, best, work)
    test = split.where(~F.col("is_train"))

    tree = _shallow_tree(split)
    trees.tree_nodes(spark, tree, HASHED_FEATURES, f"{work}/tree")
    tree_scored = trees.apply_model(tree, test, HASHED_FEATURES, [*KEY, "label"]).select(
        F.lit("entropy_tree").alias("model_name"), "label", "prediction"
    )
    nb_scored = _multinomial_on(split, HASHED_FEATURES).select(
        F.lit("multinomial_nb").alias("model_name"), "label", "prediction"
    )
    scored = materialize(tree_scored.unionByName(nb_scored), f"{work}/predictions")
    return scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error_rate"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def classify_best_code_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second classification job: test error and accuracy of both models."""
    work = new_work_dir(spark, "classify_hashed")
    best_path = write_csv(best_offer_table(spark, data_dir), f"{work}/best_offers")
    return classify_hashed(read_csv(spark, best_path, BEST_OFFER_SCHEMA), work)
