"""Model persistence, plus training, scoring and evaluation of binary classifiers."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.plans.scratch import checkpoint_with_metrics
from chatsieve.sources.tables import write_table

logger = logging.getLogger(__name__)

QUALITY_TABLE = "quality"


def save_model(model: PipelineModel, output_dir: str) -> None:
    model.write().overwrite().save(f"{output_dir}/model")


def load_model(output_dir: str) -> PipelineModel:
    """Load the model saved in a job's output directory."""
    return PipelineModel.load(f"{output_dir}/model")


def fit_classifier(
    stages: Sequence, train_df: DataFrame, output_dir: str
) -> PipelineModel:
    """Fit and save a classifier for a 0/1 ``label``, or an empty pipeline if a class is missing.

    The model is reloaded before it is returned. A freshly fitted model references its session
    through its training summary, and Spark cannot serialize a session that has observed metrics.
    """
    train_df, class_counts = _checkpoint_with_class_counts(train_df)
    pipeline = Pipeline(stages=list(stages) if all(class_counts.values()) else [])
    save_model(pipeline.fit(train_df), output_dir)
    return load_model(output_dir)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the probability of class 1 as ``output_col``, or 0.5 if the pipeline is empty."""
    if not model.stages:
        return df.withColumn(output_col, F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def report_quality(predictions: DataFrame, score_col: str, output_dir: str) -> None:
    """Log and write the class counts and the ROC AUC of ``score_col`` against ``label``."""
    predictions, class_counts = _checkpoint_with_class_counts(
        predictions.select(score_col, "label")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    auc = evaluator.evaluate(predictions) if all(class_counts.values()) else None
    logger.info("Area under the ROC curve: %s on %s", auc, class_counts)
    metrics_df = predictions.sparkSession.range(1, numPartitions=1).select(
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in class_counts.items()
        ),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    write_table(metrics_df, output_dir, QUALITY_TABLE)


def _checkpoint_with_class_counts(df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    label = F.col("label")
    return checkpoint_with_metrics(
        df, positives=F.count_if(label == 1), negatives=F.count_if(label == 0)
    )
