from pyspark.sql import functions as F

from kestrel.llm import jobs
from kestrel.llm.quality import NeighbourVote, quality_column


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.quality_scores(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.select("quality", "predicted").collect()
    poor, good = ([r.predicted for r in rows if r.quality == q] for q in (0, 1))
    assert sum(poor) < 0.1 * len(poor) and sum(good) > 0.98 * len(good)


def test_odd_texts_and_ties(spark):
    model = NeighbourVote.fit(["fine words here", "fine words there", "BUY BUY BUY", None], [1, 1, 0, 0])
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "fine words"), (3, "fine words"), (4, "x" * 200_000)], "n int, text string")
    scores = [r[0] for r in rows.orderBy("n").select(quality_column(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[2] == scores[3] > 0.5


def test_without_labels_scores_are_even():
    assert list(NeighbourVote.fit([], []).score(["a", None])) == [0.5, 0.5]
