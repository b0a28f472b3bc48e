"""Helpers for inspecting Spark query plans and the session's in-memory execution metrics."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def measured_work(spark):
    """Collect metrics for the Spark jobs run inside the block.

    On exit, the yielded object has ``jobs`` (job count), ``shuffled`` (shuffle write bytes) and
    ``held`` (peak execution memory in bytes, summed over stages).
    """
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    group_id = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(group_id)
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    attempts = [
        store.lastStageAttempt(stage) for stage in stages if tracker.getStageInfo(stage)
    ]
    metrics.jobs, metrics.shuffled = len(jobs), sum(
        stage.shuffleWriteBytes() for stage in attempts
    )
    metrics.held = sum(stage.peakExecutionMemory() for stage in attempts)


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_broadcast_bytes(df):
    """Execute a DataFrame and return the in-memory size of its largest broadcast table."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    sizes = [0]
    for node in nodes:
        if node.nodeName() == "BroadcastExchange":
            sizes.append(node.metrics().apply("dataSize").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return max(sizes)


def count_shuffles_with_column(df, column):
    """Count the shuffle exchanges in a DataFrame's plan whose input includes the column."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )
    nodes = [node.splitlines() for node in plan.split("\n\n") if node.strip()]
    return sum(
        node[0].endswith(") Exchange") and f"{column}#" in node[1] for node in nodes
    )
