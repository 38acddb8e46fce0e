from __future__ import annotations

import os
import tracemalloc

from pyspark.sql import functions as F

from cartwheel.llm.jobs import document_languages
from cartwheel.llm.language import (_identified, _reached_scores, fit_language_model, identify_languages,
                                    in_known_language, lowest_scores)
from tests.llm.helpers import documents


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, sf001).join(docs, "doc_id").where(F.col("held_out") & F.col("lang").isNotNull())
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ["the cat and the dog", "und der hund", None, "", "123 !?", "的", "the " * 50_000])
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") < 2, F.element_at(F.array(F.lit("en"), F.lit("de")),
                                                                              (F.col("doc_id") + 1).cast("int"))))
    found = identify_languages(docs.withColumn("score", F.lit("x")), fit_language_model(labelled)).orderBy("doc_id")
    assert [r["lang_pred"] for r in found.collect()][:5] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.collect()) and found.collect()[6]["lang_pred"] == "en"
    unknown = identify_languages(docs, fit_language_model(docs.limit(0)))
    assert {(r["lang_pred"], r["score"]) for r in unknown.collect()} == {("und", 0.0)}


def test_only_documents_in_a_labelled_language_stay(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    # Made-up documents without a label: two languages that no label names, and random letters.
    strange = documents(spark, [
        "Съешь же ещё этих мягких французских булок, да выпей чаю и приходи завтра утром. " * 3,
        "Bugün hava çok güzel, bu yüzden çocuklar parkta oynuyor ve anneleri onları izliyor. " * 3,
        "xq zvbk wqpt jjkd hhfg qqwx zxcv bnmk lkjh gfds qpwo eiru tyal skdj fhgz mxnc bv rtyp wvxz kqjh",
        "12 !?"], lang=None).withColumn("doc_id", -1 - F.col("doc_id"))
    kept = in_known_language(docs.unionByName(strange.select(*docs.columns)))
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.998 * docs.count()


def test_without_labels_every_document_with_a_letter_stays(spark):
    docs = documents(spark, ["the cat", "的", "12 !?", None], lang=None)
    assert [r["doc_id"] for r in in_known_language(docs).orderBy("doc_id").collect()] == [0, 1]


def test_each_text_is_scored_once(spark):
    docs = documents(spark, ["the cat and the dog"])
    plan = _reached_scores(_identified(docs, fit_language_model(docs)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_every_labelled_document_counts_for_the_limits(spark):
    words = "the cat and a dog walk over their bridge while some quick brown foxes jump under frozen lazy rivers".split()
    docs = documents(spark, ["the cat"] * 9000 + [" ".join(words[:n]) for n in range(1, len(words) + 1)])
    model = fit_language_model(docs.where("doc_id >= 9000"))
    sizes = {r["_size"] for r in _identified(docs, model).select("_size").distinct().collect()}
    assert len(sizes) > 4 and {size for _, size in lowest_scores(docs, model)} == sizes


def test_fit_does_not_hold_all_places_of_every_text(spark):
    # Made-up texts in six made-up languages. All their places at once would take 157 MB.
    labelled = spark.range(1200).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("l"), F.col("id") % 6).alias("lang"),
        F.concat_ws(" ", *[F.translate(F.hex(F.col("id") % 6 * 7919 + F.col("id") * i), "0123456789", "ghijklmnop")
                           for i in range(20)]).alias("text"))
    tracemalloc.start()
    try:
        model = fit_language_model(labelled)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == [f"l{i}" for i in range(6)]
    assert peak < 60_000_000
