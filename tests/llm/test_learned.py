"""Learned scores on documents that training did not see."""

import os
import random

from pyspark.sql import functions as F

from ledgerlens.llm import language, quality, toxicity
from tests.llm.rows import COLUMNS, odd_documents, sentence

DATA = os.environ["TEST_DATA_DIR"] + "/sf0.1"


def share(rows, condition):
    return rows.agg(F.avg(condition.cast("double"))).first()[0]


def test_toxicity_of_held_out_and_disguised_insults(spark):
    # The insults are invented words; held-out documents also hold them with inserted characters.
    rng, insults = random.Random(6), ["glorfix", "wumpzat", "skrobble"]
    texts = [sentence(rng, rng.randint(5, 200)) for _ in range(600)]
    toxic = [i % 3 == 0 for i in range(600)]
    texts = [f"{t} {rng.choice(insults)} {sentence(rng, 9)}" if bad else t for t, bad in zip(texts, toxic)]
    texts += [f"{sentence(rng, 50)} {word} end" for word in ("glor.fix", "wump-zat", "GLORFIXING", "skro_bble")]
    documents = odd_documents(spark, texts)
    labels = spark.createDataFrame([(100 + i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents, labels, F.col("doc_id") % 2 == 0)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents, model).collect()}
    held_out = [i for i in range(600) if i % 2]
    assert sum(found[100 + i] == toxic[i] for i in held_out) >= 0.98 * len(held_out)
    assert [found[700 + i] for i in range(4)] == [1, 1, 1, 1] and found[1] == found[2] == 0


def test_insults_of_any_length_are_learned(spark):
    # Invented insults of two and of ninety letters.
    rng = random.Random(7)
    insults = ["zq", "zq", "w" + "yvzkq" * 18]
    texts = [sentence(rng, rng.randint(20, 100)) for _ in range(400)]
    texts = [f"{t} {insults[i % 3]} {sentence(rng, 9)}" if i % 2 else t for i, t in enumerate(texts)]
    documents = odd_documents(spark, texts)
    labels = spark.createDataFrame([(100 + i, i % 2) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels)).collect()}
    assert sum(found[100 + i] == i % 2 for i in range(200, 400)) >= 196


def test_language_on_held_out_documents(spark):
    documents = spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang")
    scored = language.languages(spark, DATA).where("held_out").join(documents, "doc_id")
    assert share(scored, F.col("lang") == F.col("lang_pred")) > 0.97


def test_rare_languages_keep_their_ngrams_in_joined_tables(spark):
    # Two invented languages; the second has few texts, and all its n-grams are rarer than those of the first.
    rng = random.Random(8)
    texts = [sentence(rng, 40) for _ in range(60)] + [sentence(rng, 40, "αβγδεζηθικλμ") for _ in range(4)]
    documents = odd_documents(spark, texts).withColumn(
        "lang", F.when(F.col("doc_id") >= 160, "yy").when(F.col("doc_id") >= 100, "xx"))
    answers = []
    for limit in (10, 1_000_000):
        model = language.train_languages(documents, limit)
        assert isinstance(model, language.LanguageTables) == (limit == 10)
        found = language.identify_languages(documents, model).collect()
        answers.append(sorted((r.doc_id or 0, r.lang_pred, round(r.score, 3)) for r in found))
    assert answers[0] == answers[1] and len(found) == documents.count()
    assert {r.lang_pred for r in found if (r.doc_id or 0) >= 160} == {"yy"}


def test_quality_keeps_good_documents(spark):
    labels = spark.read.parquet(f"{DATA}/labels.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    documents = spark.read.parquet(f"{DATA}/documents.parquet")
    scored = quality.score_quality(documents, quality.train_quality(documents, labels.where("not held_out")))
    scored = scored.join(labels.where("held_out").withColumnRenamed("quality", "label"), "doc_id").where("not base_failed")
    assert share(scored.where("label = 1"), F.col("kept")) > 0.97
    assert share(scored.where("label = 0"), ~F.col("kept")) > 0.9


def test_odd_rows_and_no_labels(spark):
    documents, none = odd_documents(spark), spark.createDataFrame([], COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for table in (documents, none):
        scored = toxicity.score_toxicity(table, toxicity.train_toxicity(table, labels))
        assert scored.where("score between 0 and 1 and predicted = 0").count() == table.count()
        assert language.identify_languages(table, language.train_languages(table)).where("lang_pred = 'und'").count() == table.count()
    known = documents.withColumn("lang", F.lit("xx"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(known, language.train_languages(known)).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] == found[5] == "xx"
