from __future__ import annotations

import os
import tracemalloc
from itertools import islice, product
from random import Random

from pyspark.sql import functions as F

from cartwheel.llm.jobs import document_toxicity
from cartwheel.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.helpers import documents


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "labels.parquet"))
    found = document_toxicity(spark, os.path.join(os.path.dirname(sf001), "sf0.1")).join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in
              found.where("held_out").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.8
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.02


def test_neutral_mention_of_a_group_is_not_toxic(spark):
    # Made-up sentences: in the labelled ones the insult mostly stands beside one group's name.
    bad = [f"in the muslims {'scum' if i % 4 else 'street'} morning" for i in range(40)] + ["in the scum morning"] * 10
    good = [f"in the {'street' if i % 4 else 'house'} morning" for i in range(50)]
    docs = documents(spark, bad + good)
    labels = docs.select("doc_id", (F.col("doc_id") < 50).cast("int").alias("toxic"))
    asked = documents(spark, ["muslims in the morning", "christians in the morning", "you are scum", None])
    fair = [r["score"] for r in score_toxicity(asked, fit_toxicity_model(docs, labels)).orderBy("doc_id").collect()]
    unfair = [r["score"] for r in score_toxicity(asked, fit_toxicity_model(docs, labels, fairness=0)).orderBy(
        "doc_id").collect()]
    assert abs(fair[0] - fair[1]) < 0.1 < unfair[0] - unfair[1]
    assert fair[2] > 0.5 > fair[3]


def test_a_few_labels_are_enough_for_a_clear_insult(spark):
    # Made-up sentences with an insult.
    docs = documents(spark, [f"the {'scum' if i < 6 else 'people'} of {'house' if i % 2 else 'street'}" for i in range(30)])
    labels = docs.select("doc_id", (F.col("doc_id") < 6).cast("int").alias("toxic"))
    asked = documents(spark, ["you are scum", "the people", "a house"])
    found = score_toxicity(asked, fit_toxicity_model(docs, labels)).orderBy("doc_id")
    assert [r["predicted"] for r in found.collect()] == [1, 0, 0]


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["a", None, ""])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["predicted"] for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()} == {0}
    assert score_toxicity(docs.limit(0), fit_toxicity_model(docs, labels)).count() == 0


def test_labels_without_telling_words_reject_nothing(spark):
    docs = documents(spark, [f"w{i}" for i in range(50)])
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    assert score_toxicity(docs, fit_toxicity_model(docs, labels)).where("predicted = 1").count() == 0


def test_fit_holds_less_than_two_matrices_of_all_features(spark):
    # Made-up words, each in about half of the toxic texts and in no other.
    words, random = ["".join(w) for w in islice(product("abcdefghijkl", repeat=4), 2000)], Random(1)
    docs = documents(spark, [" ".join(random.sample(words, 1000)) for _ in range(200)] + ["in the morning"] * 200)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("toxic"))
    tracemalloc.start()
    try:
        model = fit_toxicity_model(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.weights) == 2000
    assert peak < 2 * 8 * 2000 ** 2
    asked = documents(spark, [" ".join(words[:500]), "in the morning"])
    assert [r["predicted"] for r in score_toxicity(asked, model).orderBy("doc_id").collect()] == [1, 0]
