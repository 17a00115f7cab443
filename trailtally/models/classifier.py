"""Training, scoring and persistence for the shared regularised logistic regression pipeline."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.clock import format_path_timestamp
from trailtally.sources import folders
from trailtally.workspace import checkpoint_eagerly

NUM_HASH_FEATURES = 2**12


def fit_classifier(
    df: DataFrame, features: Mapping[str, str], label_col: str, prior_weight: float
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col``. ``features`` maps names to SQL expressions over ``df``.

    String features are hashed, so there is no vocabulary to collect and null or unseen values can still be
    scored. The regularisation penalty is equivalent to ``prior_weight`` examples, so it weakens as the data grows.
    """
    # Add one featureless row per class so that single-class or empty data cannot produce probabilities of 0 or 1.
    smoothing_df = df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    labelled_df = df.withColumn("label", F.col(label_col).cast("double"))
    training_df = checkpoint_eagerly(
        labelled_df.unionByName(smoothing_df, allowMissingColumns=True)
    )
    feature_exprs = {
        f"feature_{name}": expression for name, expression in features.items()
    }
    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in feature_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(feature_exprs),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            regParam=prior_weight / training_df.count(),
            tol=1e-4,
            probabilityCol="chances",
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("chances")[1].alias(output_col)
    )


def save_model(model: PipelineModel, model_dir: str) -> None:
    """Save the model to a timestamped subdirectory of ``model_dir``, keeping earlier versions."""
    model.save(f"{model_dir}/{format_path_timestamp()}")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest fully written model from ``model_dir``."""
    # The coefficients are written last, so their _SUCCESS marker indicates a complete save.
    success_markers = folders.glob_paths(spark, model_dir, "*/stages/*/data/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"No stored model under {model_dir}")
    return PipelineModel.load(f"{model_dir}/{success_markers[-1].partition('/')[0]}")
