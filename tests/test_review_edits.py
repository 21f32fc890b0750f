"""Changes of recrawled reviews, in any order of arrival and over restarts."""

import datetime as dt

from reelscope.sources.tables import SCHEMAS
from reelscope.streaming import review_edits

# Made-up texts: (_id, batch, hour of the fetch, text).
FETCHES = [("a", 1, 1, "one"), ("a", 2, 2, "one two"), ("a", 3, 3, "one two"), ("a", 4, 4, None), ("a", 5, 5, "three"),
           ("b", 1, 1, "first"), ("b", 2, 2, "second"), ("c", 2, 1, None), (" a", 1, 1, "One")]
BODIES = [("a", 1, "5", "one"), ("c", 2, "5", "text"), ("d", 3, "5", "only"), ("e", 4, "5", None)]
EXPECTED = {("a", 2, "extended"), ("a", 4, "withdrawn"), ("a", 5, "restored"), ("b", 1, "new"), ("b", 2, "rewritten"),
            ("c", 2, "withdrawn"), (" a", 1, "new")}
LATEST = {("a", "three"), ("b", "second"), ("c", None), ("d", "only"), ("e", None), (" a", "One")}


def _add(spark, folder, fetches):
    rows = [(i, batch, 1, "5", text, dt.datetime(2026, 7, 1, hour)) for i, batch, hour, text in fetches]
    spark.createDataFrame(rows, SCHEMAS["body_recrawls"]).coalesce(1).write.mode("append") \
        .parquet(f"{folder}/body_recrawls.parquet")


def test_late_fetches_and_restarts(spark, tmp_path):
    spark.createDataFrame(BODIES, SCHEMAS["review_bodies"]).write.parquet(f"{tmp_path}/review_bodies.parquet")

    def run(name):
        df = review_edits.streaming_review_edits_job(spark, str(tmp_path), f"{tmp_path}/log", f"{tmp_path}/checkpoint",
                                                     f"{tmp_path}/{name}")
        rows = df.collect()
        return {(r["_id"], r["batch_id"], r["change"]) for r in rows}, len(rows)

    _add(spark, tmp_path, [])
    assert run("none")[1] == 0
    # The newest fetches arrive first, so the first report has to be corrected.
    _add(spark, tmp_path, FETCHES[4::-4] + FETCHES[6:7])
    assert ("b", 2, "new") in run("early")[0]
    _add(spark, tmp_path, FETCHES[::-1])
    assert run("late") == (EXPECTED, len(EXPECTED))
    _add(spark, tmp_path, FETCHES[:5])
    assert run("again") == (EXPECTED, len(EXPECTED))
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/again").collect()} == LATEST
