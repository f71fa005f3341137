"""Text stages: what they learn, from which rows, and whether they survive saving."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from quarry.plans import messages


def made_up(spark):
    """Made-up messages: requests for help against news."""
    texts = [("please send water and food to the village", "Action"), ("the storm moved north over the sea", "Information")]
    return spark.createDataFrame([(i, *texts[i % 2]) for i in range(40)], "message_id long, text string, category string")


def test_saved_classifier_takes_raw_text(spark, tmp_path):
    model = messages.fit_text_classifier(made_up(spark), LogisticRegression(maxIter=10))
    model.write().save(str(tmp_path / "model"))
    new = spark.createDataFrame([("Send food, please!",), ("A storm over the sea",), ("",), (None,)], "text string")
    predicted = [r.predicted for r in PipelineModel.load(str(tmp_path / "model")).transform(new).collect()]
    assert predicted[:2] == ["Action", "Information"] and len(predicted) == 4


@pytest.mark.parametrize("job", [messages.message_pipeline_search])
def test_feature_search_chooses_one(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert len(rows) == 8 and [r.f1 for r in rows if r.chosen] == [max(r.f1 for r in rows)]


def test_labels_for_every_message(spark, sf001):
    rows = messages.message_auto_labels(spark, sf001).collect()
    table = {r.message_id: r for r in spark.read.parquet(f"{sf001}/messages.parquet").collect()}
    assert len(rows) == len(table) and all(r.predicted for r in rows)
    sure = {i for i, r in table.items() if r.category and r.category_confidence == 1}
    assert {r.message_id for r in rows if r.role != "other"} == sure
    same_text = {}
    assert all(same_text.setdefault(table[r.message_id].text, r.predicted) == r.predicted for r in rows)
