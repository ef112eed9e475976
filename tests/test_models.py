import math

import pytest
from offerlens.plans import model_jobs


def test_split_weighted_share(spark, sf001):
    split = model_jobs.split_weighted(spark, sf001)
    n = split.count()
    share = split.where("is_train").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)


def test_deep_tree_scores_agree_with_its_predictions(spark, sf001):
    predicted = {tuple(r)[:3]: r for r in model_jobs.tree_deep_predict(spark, sf001).collect()}
    scores = {}
    for r in model_jobs.tree_deep_probabilities(spark, sf001).collect():
        scores.setdefault(tuple(r)[:3], {})[r.code] = r.probability
    keys = model_jobs.split_exact(spark, sf001).where("is_test").select(*model_jobs.KEY)
    assert scores.keys() == predicted.keys() == {tuple(r) for r in keys.collect()}
    for key, shares in scores.items():
        assert sum(shares.values()) == pytest.approx(1)
        assert shares[predicted[key].prediction] == max(shares.values())
    right = sum(r.label == r.prediction for r in predicted.values())
    assert right / len(predicted) > 0.25  # four codes


def test_logistic_predicts_training_codes(spark, sf001):
    out = model_jobs.logistic_regression_predict(spark, sf001)
    codes = {r[0] for r in out.select("prediction").distinct().collect()}
    assert codes <= {1, 2, 3, 4, 5}
