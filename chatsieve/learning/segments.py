"""Segment senders by clustering on message volume, recipient diversity and banned-word rate."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.inputs import read_words
from chatsieve.learning.models import save_model
from chatsieve.operators.masking import mask_words
from chatsieve.operators.policy import Clock, Rules
from chatsieve.plans.scratch import checkpoint_with_metrics, new_scratch_dir
from chatsieve.sources.tables import read_texts


def learn_sender_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster senders with k-means to separate regular users, abusive users and spammers.

    The saved ``model`` holds the scaler and centroids, and takes ``build_sender_profiles`` output.
    If all profiles are identical, every sender is assigned to segment 0 and no model is saved.
    """
    output_dir = output_dir or new_scratch_dir(spark, "learn_sender_segments")
    word_rules = read_words(spark, data_dir, Clock.SNAPSHOT)
    output_cols = ["sender", "sent", "spread", "hit_share"]
    features = F.struct(*output_cols[1:])
    profiles, metrics = checkpoint_with_metrics(
        build_sender_profiles(read_texts(spark, data_dir), word_rules),
        differ=F.min(features) != F.max(features),
    )
    if not metrics["differ"]:
        return profiles.select(*output_cols, F.lit(0).alias("segment"))
    stages = [
        VectorAssembler(
            inputCols=["log_sent", "spread", "hit_share"], outputCol="profile"
        ),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=segments, predictionCol="segment", seed=seed, maxIter=50, tol=0.005),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    save_model(model, output_dir)
    return model.transform(profiles).select(*output_cols, "segment")


def build_sender_profiles(messages: DataFrame, word_rules: Rules) -> DataFrame:
    """Aggregate messages into one profile per case-folded sender.

    ``sent`` is the message count, ``spread`` the number of distinct recipients per message, and
    ``hit_share`` the fraction of messages that contain a banned word.
    """
    return (
        mask_words(messages.filter(F.col("sender").isNotNull()), word_rules)
        .groupBy(fold_case("sender").alias("sender"))
        .agg(
            F.count("*").alias("sent"),
            (F.count_distinct("record_key") / F.count("*")).alias("spread"),
            (F.count_if(F.col("hits") > 0) / F.count("*")).alias("hit_share"),
        )
        .withColumn("log_sent", F.ln("sent"))
    )
