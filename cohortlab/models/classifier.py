"""Logistic regression for propensity and uplift scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import total
from cohortlab.sources.scratch import materialize

# Feature hashing bounds dimensionality regardless of cardinality and needs no extra pass over the data.
NUM_HASHED_FEATURES = 2**12
# Precision of the normal prior on each coefficient (L2 penalty), which shrinks rare categories towards the mean.
PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class ProbabilityModel:
    """Binary classifier that falls back to a smoothed base rate if the training data lacks either class."""

    examples: int
    base_rate: float
    regression: PipelineModel | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
    ) -> "ProbabilityModel":
        """Fit on numeric and string features, treating strings as categorical.

        Identical examples are first aggregated into one weighted row. With coarsely rounded features,
        the optimiser then iterates over a table whose size barely grows with the input.
        """
        counts = train_df.groupBy(label_col, *feature_cols).agg(
            F.count("*").alias("weight")
        )
        weighted_df = materialize(counts.sortWithinPartitions(label_col, *feature_cols))
        n_examples, n_positives = weighted_df.agg(
            total("weight"), total(F.col("weight") * F.col(label_col))
        ).first()
        base_rate = (n_positives + 0.5) / (n_examples + 1)
        if n_positives in (0, n_examples):
            return cls(n_examples, base_rate)
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        estimator = LogisticRegression(
            labelCol=label_col,
            weightCol="weight",
            regParam=PRIOR_PRECISION / n_examples,
            standardization=False,
            tol=1e-5,
        )
        return cls(
            n_examples,
            base_rate,
            PipelineModel([hasher, estimator.fit(hasher.transform(weighted_df))]),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.regression is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        probability = F.round(vector_to_array(F.col("probability"))[1], 8)
        return self.regression.transform(df).select(
            *df.columns, probability.alias(output_col)
        )
