"""Logistic regression on named feature columns.

The objective is convex and there is no sampling, so results are reproducible for any partitioning.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a lightly regularised model. `label_col` indexes two or more classes from 0."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(labelCol=label_col, regParam=0.01, tol=1e-4)
    return Pipeline(stages=[assembler, regression]).fit(examples)
