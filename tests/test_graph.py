import random

from reelscope.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    ids = list(range(3_000))
    random.Random(9).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(5_000, 5_001), (5_001, 5_000), (7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    got = {r["vertex"]: r["component"] for r in rows}
    assert got == {i: 0 for i in ids} | {5_000: 5_000, 5_001: 5_000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_few_edges_need_few_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    spark.sparkContext.setJobGroup("few-edges", "")
    try:
        edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
        assert {r["component"] for r in connected_components(edges).collect()} == {0}
        tracker = spark.sparkContext.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup("few-edges") for s in tracker.getJobInfo(job).stageIds}
        tasks = [info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Only the shuffles that bring the edges together use all partitions, not those of every round.
    assert sum(tasks) < 5 * 97
