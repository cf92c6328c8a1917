"""Training shuffles the texts before the first step, then shuffles only per-block model updates."""

import re

from chatsieve.llm import parcels
from chatsieve.llm.toxicity import FtrlConfig, train_toxicity
from tests.support import settings

DOCUMENTS_SCHEMA = "doc_id bigint, text string, toxic int"
# Synthetic text: "grelk" is an insult. These rows fill three blocks with the settings below.
ROWS = [(n, "you grelk" if n % 2 else "thank you", n % 2) for n in range(300)]
THREE_BLOCK_SETTINGS = {parcels.BLOCK_BYTES_SETTING: "1000"}


def test_training_step_shuffles_only_model_updates(spark, monkeypatch):
    original_store = parcels._store
    original_send = parcels.Parcels.send_gradually
    plans = []
    task_counts = []

    def store_spy(df, record_type):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, record_type)

    def send_spy(self, *args, **kwargs):
        task_counts.append(self.rows.rdd.getNumPartitions())
        return original_send(self, *args, **kwargs)

    monkeypatch.setattr(parcels, "_store", store_spy)
    monkeypatch.setattr(parcels.Parcels, "send_gradually", send_spy)
    docs_df = spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA)
    with settings(spark, THREE_BLOCK_SETTINGS), parcels.temporary_blocks():
        train_toxicity(docs_df, docs_df, FtrlConfig(mixing_steps=2))
        assert not any(table.exists() for table in parcels._created_tables.get())
    step_plans = [plan for plan in plans if "CartesianProduct" in plan]
    assert [len(re.findall("Exchange", plan)) for plan in step_plans] == [1, 1, 1, 1]
    assert task_counts == [1, 1, 1, 3]


def test_duplicates_and_null_ids_or_labels_do_not_affect_weights(spark):
    empty_text_rows = [(300, None, 0), (301, "", 1)]
    ignored_rows = [
        *ROWS[:50],
        *empty_text_rows,
        (None, "you grelk", 0),
        (302, "you grelk", None),
    ]
    weights = []
    for rows in (ROWS + empty_text_rows, ROWS + empty_text_rows + ignored_rows):
        docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        with settings(spark, THREE_BLOCK_SETTINGS):
            model = train_toxicity(docs_df, docs_df, FtrlConfig(mixing_steps=1))
        weights.append(dict(zip(model.features, model.weights)))
    assert weights[0] and weights[0] == weights[1]
