import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import jobs
from kestrel.llm.language import ORDER, LanguageModels, language_column, symbols

TEXTS = {"en": ["the cat sat on the mat and the dog ran"] * 3 + ["this is that and those are these"],
         "fr": ["le chat est sur le tapis et le chien court"] * 3 + ["ceci est cela et ceux sont ces"]}


def test_predictions_on_held_out_documents(spark, data_root):
    found = jobs.language_predictions(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").filter("held_out and lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_texts_without_letters_are_unknown(spark):
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?"), (3, "the dog"), (4, "the dog"), (5, "le chien " * 20_000)], "n int, text string")
    found = [r[0] for r in rows.orderBy("n").select(language_column(F.col("text"), LanguageModels.fit(TEXTS))).collect()]
    assert [r.lang for r in found] == ["und", "und", "und", "en", "en", "fr"]
    assert [r.score for r in found[:3]] == [0, 0, 0] and found[3] == found[4] and 0.5 < found[3].score <= 1


def test_nothing_learned():
    assert list(LanguageModels.fit({}).identify(["abc"])) == [("und", 0.0, False)]


def test_probabilities_sum_to_one():
    model = LanguageModels.fit(TEXTS)
    context = symbols("the c")
    alphabet = np.unique(np.concatenate([symbols(t) for texts in TEXTS.values() for t in texts]))
    bits = lambda s: model.entropies([s])[0] * (len(s) - ORDER + 1)
    total = sum(np.exp2(bits(context) - bits(np.append(context, c))) for c in alphabet)
    unseen = model.floor  # weight that the models keep for one unknown character, at most
    assert (total <= 1 + 1e-5).all() and (total >= 1 - unseen - 1e-5).all()
