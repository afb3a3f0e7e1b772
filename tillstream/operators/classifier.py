"""Binary classification with logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

REGULARIZATION = 0.01
TOLERANCE = 1e-4


def with_predicted_probability(
    df: DataFrame, labeled_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a logistic regression and add ``score``, the probability that ``label_col`` is true.

    Both DataFrames must have the numeric, non-null ``feature_cols``. If ``labeled_df`` does not
    contain both classes, no model is fitted and every row gets the Laplace-smoothed base rate.
    """
    total_count, positive_count = labeled_df.agg(
        count("*"), count_if(label_col)
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn("score", lit((positive_count + 1) / (total_count + 2)))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    training_df = assembler.transform(
        labeled_df.withColumn("label", col(label_col).cast("double"))
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE).fit(training_df)
    weights = model.coefficients.toArray().tolist()
    terms = [col(name) * weight for name, weight in zip(feature_cols, weights)]
    return df.withColumn("score", 1 / (1 + exp(-sum(terms, lit(model.intercept)))))
