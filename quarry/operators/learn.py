"""Supervised learners built from Spark ML stages.

Features are sparse term or code vectors built with Spark ML transformers, and
models are trained with Spark ML estimators, so training is distributed over
the example rows (gradient aggregation is a tree reduce over partitions).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_predict_tokens(
    train: DataFrame,
    test: DataFrame,
    tokens: str,
    label: str,
    model: str = "logistic",
    binary: bool = True,
    n_features: int = 1 << 18,
) -> DataFrame:
    """Train on ``train`` (array<string> ``tokens`` and a string ``label``) and predict ``test``.

    Tokens are hashed into ``n_features`` columns, so no vocabulary is built and none is left out.
    Returns ``test`` with a string column ``prediction_label``, always one of the
    labels seen in training.
    """
    indexer = StringIndexer(inputCol=label, outputCol="__label", handleInvalid="keep")
    vectorizer = HashingTF(inputCol=tokens, outputCol="__features", binary=binary, numFeatures=n_features)
    if model == "bayes":  # by the other classes' counts, so the many empty columns weigh alike on small and large classes
        estimator = NaiveBayes(featuresCol="__features", labelCol="__label", smoothing=1.0, modelType="complement")
    else:
        estimator = LogisticRegression(
            featuresCol="__features", labelCol="__label", maxIter=1000, regParam=1e-4, family="multinomial"
        )
    fitted = Pipeline(stages=[indexer, vectorizer, estimator]).fit(train)
    if model != "bayes" and fitted.stages[2].summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError("the classifier did not converge")
    labels = fitted.stages[0].labels
    scored = fitted.transform(test.withColumn(label, F.lit(labels[0]) if labels else F.lit("")))
    back = IndexToString(inputCol="prediction", outputCol="prediction_label", labels=labels)
    return back.transform(scored).drop("__label", "__features", "rawPrediction", "probability", "prediction")
