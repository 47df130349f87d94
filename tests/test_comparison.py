import numpy as np
import pytest
from netsift.plans.experiments import robust_alpha


def test_alpha_is_the_smallest_of_the_best(spark):
    cv = spark.createDataFrame([(0.1, "auc", 0.9), (0.01, "auc", 0.9 - 1e-12), (0.001, "auc", 0.8), (1e-9, "f1", 1.0)], "alpha double, metric string, mean double")
    assert robust_alpha(cv, [1e-9, 0.1]) == 0.01 and robust_alpha(cv.filter("metric = 'f1'"), [1e-9, 0.1]) == 1e-9
