"""Connected components over graphs with a node that most others point to."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.operators import graph


def test_a_busy_node_is_not_moved_to_one_task(spark):
    star = spark.range(1, 20_001, 1, 8).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
    pairs = spark.range(30_000, 50_000, 2, 8).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    joined = graph._with_least(star.unionByName(pairs), 30_000)
    assert joined.filter("src = 0 and least <> 1 or src > 0 and least <> dst").count() == 0
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 10_500


def test_components_around_busy_nodes(spark):
    """Two stars joined by a chain that passes through their leaves, a pair, a loop and a NULL end."""
    first = [(5, i) for i in range(1000, 3500)]
    second = [(i, 9000) for i in range(4000, 6500)]
    chain = [(3499, 3600), (3600, 3601), (3601, 4000)]
    edges = first + second + chain + [(7, 8), (8, 7), (6, 6), (None, 5)]
    found = {r.node: r.root for r in graph.component_roots(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    members = {n for edge in first + second + chain for n in edge}
    assert found == {n: 5 for n in members} | {7: 7, 8: 7}


def test_a_small_graph_takes_few_tasks(spark):
    """Each task of a shuffle leaves files behind, so few edges must not be dealt to all partitions."""
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    edges = spark.range(0, 6, 1, 6).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    sc = spark.sparkContext
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        sc.setJobGroup("small-graph", "components of a short chain")
        roots = graph.component_roots(edges)
        jobs = [sc.statusTracker().getJobInfo(job) for job in sc.statusTracker().getJobIdsForGroup("small-graph")]
        stages = [sc.statusTracker().getStageInfo(stage) for stage in {s for job in jobs for s in job.stageIds}]
        assert roots.filter("root <> 0").count() == 0
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    tasks = [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]
    assert sum(tasks) < 45 * len(tasks)
