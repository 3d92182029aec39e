"""Regularized linear models over hashed features, trained with Spark ML."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.operators.rollup import median_minutes, rollup

NUM_HASHED_FEATURES = 1 << 16
# L2 strength in pseudo-samples. Shrinks coefficients toward zero to limit rare features' effect.
CLASSIFIER_PRIOR = 10.0
REGRESSOR_PRIOR = 20.0
MAX_ITERATIONS = 30
TOLERANCE = 1e-4
PROBABILITY_BINS = 10_000


def train_classifier(df: DataFrame, label_col: str, path: str) -> None:
    """Fit a logistic regression on ``facts`` for a boolean label and save it to ``path``."""
    labeled_df = df.select("facts", F.col(label_col).cast("double").alias("label"))
    _train(LogisticRegression(family="binomial"), labeled_df, CLASSIFIER_PRIOR, path)


def train_duration_model(df: DataFrame, minutes_col: str, path: str) -> None:
    """Fit and save a linear regression on ``facts``, using log durations to reduce skew."""
    labeled_df = df.select("facts", F.log1p(minutes_col).alias("label"))
    _train(LinearRegression(solver="l-bfgs"), labeled_df, REGRESSOR_PRIOR, path)


def predict_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Score rows with the classifier saved at ``path``."""
    return _score(df, path, vector_to_array(F.col("probability"))[1].alias(output_col))


def predict_duration(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Score rows with the duration model saved at ``path``."""
    return _score(
        df, path, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(output_col)
    )


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted probability and observed positive rate."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    bins = scored_df.groupBy(
        F.floor(F.col(probability_col) * PROBABILITY_BINS).alias("bin")
    ).agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    sample_count = F.sum(positives + negatives)
    return bins.withColumn("pairs_in_order", positives * negatives_below).agg(
        F.zeroifnull(sample_count).cast("bigint").alias("scored_cases"),
        F.try_divide(
            F.sum("pairs_in_order"), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
        (F.sum("expected") / sample_count).alias("mean_probability"),
        (F.sum(positives) / sample_count).alias("observed_share"),
    )


def evaluate_duration_model(
    scored_df: DataFrame, training_df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a baseline.

    The baseline always predicts the training median.
    """
    median = rollup(training_df, [], {"median": median_minutes(actual_col)}).scalar()

    def mean_absolute_log_error(estimate_col: str) -> Column:
        return F.avg(F.abs(F.log1p(estimate_col) - F.log1p(actual_col)))

    return scored_df.withColumn("training_median", median).agg(
        F.count(actual_col).alias("scored_cases"),
        mean_absolute_log_error(predicted_col).alias("error"),
        mean_absolute_log_error("training_median").alias("baseline_error"),
    )


def _train(
    estimator: Estimator, labeled_df: DataFrame, prior: float, path: str
) -> None:
    # Add two featureless rows, labeled 0 and 1, so the model can be fit with no training history.
    dummy_df = labeled_df.sparkSession.range(2, numPartitions=1).select(F.array(), "id")
    hashing_tf = HashingTF(
        inputCol="facts", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        regParam=prior / (labeled_df.count() + 2),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(hashing_tf.transform(labeled_df.union(dummy_df)))
    PipelineModel([hashing_tf, model]).write().overwrite().save(path)


def _score(df: DataFrame, path: str, output_expr: Column) -> DataFrame:
    return PipelineModel.load(path).transform(df).select(*df.columns, output_expr)
