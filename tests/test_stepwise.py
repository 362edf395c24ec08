import math
import random

import pytest

from credere.operators import models as ML
from credere.operators.stepwise import EVERY_ROW, Model, fit_together, select_stepwise
from credere.plans.monitoring import correlations


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up predictors: ``mixed`` holds a bit of both causes, so it is the best single one and useless beside them."""
    rng = random.Random(12)
    made = []
    for i in range(6000):
        a, b, noise = (rng.gauss(0, 1) for _ in range(3))
        y = int(rng.random() < 1 / (1 + math.exp(2 - 1.2 * a - 1.2 * b)))
        made.append((i % 4, y, a, b, a + b + 0.8 * rng.gauss(0, 1), noise))
    return spark.createDataFrame(made, "fold int, y int, a double, b double, mixed double, noise double").repartition(5).cache()


def test_models_fitted_together_equal_single_fits(rows):
    sets = [Model(("a", "mixed"), EVERY_ROW), Model(("b",), 2)]
    for model, weights in zip(sets, fit_together(rows, sets, "y", "fold", ridge=0.0)):
        alone = ML.fit_logistic(rows.filter(rows.fold != model.fold), list(model.predictors), "y")
        assert weights == pytest.approx([w for _, w in ML.coefficients(alone, list(model.predictors))], abs=1e-5)


def test_an_early_choice_later_goes(rows):
    related = {(r["col_a"], r["col_b"]): r["r"] for r in correlations(rows, ["a", "b", "mixed", "noise", "y"]).collect()}
    steps = select_stepwise(rows, ["a", "b", "mixed", "noise"], "y", "fold", 4, related, min_gain=0.004)
    assert steps[0].added == "mixed" and any(s.removed == "mixed" for s in steps)
    assert set(steps[-1].predictors) == {"a", "b"}
