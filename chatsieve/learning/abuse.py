"""A classifier trained on moderator labels to detect abuse that the word list misses."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.evaluation import evaluate_once
from chatsieve.functions.text import fold_case, extract_letter_runs
from chatsieve.learning.models import fit_classifier, report_quality, with_probability
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources.tables import read_table, read_texts

_SUFFIX_LENGTH = 2


def learn_abuse_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each text with the probability that a moderator would label it abusive.

    Trains a logistic regression on hashed terms, so model size does not grow with the vocabulary,
    and saves it as ``model``. Held-out labels are used only for the ``quality`` table.
    """
    output_dir = output_dir or new_scratch_dir(spark, "learn_abuse_score")
    texts = read_texts(spark, data_dir).select("seq", "content").dropna()
    labels = read_table(spark, data_dir, "message_reviews").dropna()
    labelled = texts.join(labels, "seq").withColumn(
        "label", F.col("abusive").cast("double")
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=1 << 17, binary=True
        ),
        LogisticRegression(regParam=0.002, standardization=False, maxIter=25),
    ]
    training_data = _with_terms(labelled.filter(~F.col("held_out"))).select(
        "terms", "label"
    )
    model = fit_classifier(stages, training_data, output_dir)
    report_quality(
        score_messages(model, labelled.filter("held_out")), "score", output_dir
    )
    return score_messages(model, texts).select("seq", "score")


def score_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add a ``score`` for each message's content to a batch or streaming DataFrame."""
    return with_probability(model, _with_terms(messages), "score").drop("terms")


def _with_terms(messages: DataFrame) -> DataFrame:
    """Add ``terms``: case-folded words plus their suffixes, which generalize to unseen words."""
    words = extract_letter_runs(fold_case(F.coalesce("content", F.lit(""))))
    suffixes = F.transform(
        "terms", lambda word: F.concat(F.lit("-"), F.right(word, F.lit(_SUFFIX_LENGTH)))
    )
    with_words = messages.select("*", evaluate_once(words, "terms"))
    return with_words.withColumn("terms", F.concat("terms", suffixes))
