"""Logistic regression over a bag of text tokens."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

# Feature hashing gives a fixed model size, needs no vocabulary, and handles unseen tokens.
HASHED_FEATURES = 1 << 15
# Each iteration scans all examples, and held-out accuracy plateaus well before this limit.
MAX_PASSES = 30


def train_classifier(
    examples: DataFrame,
    label: str,
    folder: str,
    reg_param: float,
    num_features: int = HASHED_FEATURES,
    max_iter: int = MAX_PASSES,
) -> None:
    """Train a model to predict the boolean ``label`` from the ``tokens`` column and save it to a new ``folder``.

    Features are not standardized, so L2 regularization (``reg_param``) shrinks rare tokens more than common ones.
    Tokens are hashed into ``num_features`` buckets and colliding tokens share a weight, so use about ten times
    the number of distinct tokens. Training stops at convergence or after ``max_iter`` iterations.
    """
    # Add one featureless example per label as a uniform prior on the base rate. This keeps the fit
    # well-defined for a period with only one label or no examples.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        array().alias("tokens"), col("id").alias("label")
    )
    training = examples.select(
        "tokens", col(label).cast("bigint").alias("label")
    ).union(prior)
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            family="binomial",
            regParam=reg_param,
            standardization=False,
            maxIter=max_iter,
        ),
    ]
    Pipeline(stages=stages).fit(training).save(folder)


def score(examples: DataFrame, folder: str) -> DataFrame:
    """Apply the saved model, replacing ``tokens`` with the positive-class probability in ``score``."""
    scored = PipelineModel.load(folder).transform(examples)
    return scored.select(
        *examples.drop("tokens").columns,
        vector_to_array(col("probability"))[1].alias("score")
    )
