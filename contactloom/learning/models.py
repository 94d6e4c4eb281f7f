"""Shared utilities for supervised models: feature hashing, and persistence of models and their metrics.

An example is a list of ``terms`` such as ``channel_type=voice``, a ``label`` and a ``weight``. Feature
hashing gives the model a fixed size and lets it score unseen terms. Duplicate examples are aggregated
into one weighted row before training, so optimiser iterations stay cheap even on a very large table.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from contactloom.plans.staging import stage, temporary_staging
from contactloom.sources.literals import create_literal_df
from contactloom.sources.stored import Store, StoredTable

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 2**14
# Partial sums are merged in nondeterministic order, adding noise to model output far below this precision.
DECIMALS = 6
EXAMPLE_SCHEMA = "terms array<string>, label double, weight double"


@dataclass(frozen=True)
class TrainingResult:
    """Predictions and evaluation metrics for the holdout set."""

    predictions: DataFrame
    quality: dict[str, float | None]


def term(column: str) -> Column:
    """Encode a column as a ``name=value`` term. Null is treated as a separate category."""
    return concat_ws("=", lit(column), column)


def positive_class_probability() -> Column:
    return F.round(vector_to_array(col("probability"))[1], DECIMALS)


class StoredModel:
    """A persisted model. A new version becomes visible to readers only once its metrics are published."""

    def __init__(self, store: Store, name: str) -> None:
        self.name = name
        self.quality = StoredTable(store.spark, f"{store.root}/models/{name}")
        self._trained: str | None = None

    def train(self, examples: DataFrame, *stages: Estimator) -> PipelineModel:
        """Fit the stages on the hashed terms, save the model, and return the reloaded copy."""
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        )
        model_path = self._new_folder()
        with temporary_staging(examples.sparkSession):
            sorted_examples = stage(
                examples.sortWithinPartitions(examples.columns), "examples"
            )
            Pipeline(stages=[hashing_tf, *stages]).fit(sorted_examples).save(model_path)
        return PipelineModel.load(model_path)

    def save_weights(self, weights: DataFrame) -> DataFrame:
        """Save a table of model weights and return the reloaded copy."""
        model_path = self._new_folder()
        weights.write.parquet(model_path)
        return weights.sparkSession.read.parquet(model_path)

    def train_yes_or_no(self, df: DataFrame, terms: Column) -> PipelineModel:
        """Train a binary logistic regression classifier.

        ``df`` must contain a 0/1 ``label`` and the columns referenced by ``terms``. One dummy example
        is added per class, so an empty training set still yields a model that predicts 0.5.
        """
        weighted_df = df.groupBy(df.columns).agg(count("*").alias("weight"))
        examples = weighted_df.select(
            terms.alias("terms"), col("label").cast("double"), "weight"
        )
        prior = [{"terms": [], "label": label, "weight": 1.0} for label in (0.0, 1.0)]
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1e-4,
            standardization=False,
            maxIter=30,
            tol=1e-5,
        )
        return self.train(
            examples.union(create_literal_df(df.sparkSession, prior, EXAMPLE_SCHEMA)),
            regression,
        )

    def publish(self, metrics: dict[str, float | None]) -> dict[str, float | None]:
        """Save and log the metrics, and promote the newly trained model to the current version."""
        metric_rows = [
            {"measure": metric, "value": value} for metric, value in metrics.items()
        ]
        metrics_df = create_literal_df(
            self.quality.spark, metric_rows, "measure string, value double"
        )
        self.quality.replace(metrics_df, notes={"model": self._trained})
        log.info("Held-out quality of %s: %s", self.name, metrics)
        return metrics

    def load(self) -> PipelineModel:
        return PipelineModel.load(self._published_folder())

    def load_weights(self) -> DataFrame:
        return self.quality.spark.read.parquet(self._published_folder())

    def _new_folder(self) -> str:
        self._trained = f"trained/{uuid.uuid4().hex}"
        return f"{self.quality.path}/{self._trained}"

    def _published_folder(self) -> str:
        relative_path = self.quality.version().notes.get("model")
        if relative_path is None:
            raise FileNotFoundError(f"No model '{self.name}' has been published.")
        return f"{self.quality.path}/{relative_path}"
