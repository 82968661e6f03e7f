import uuid
from contextlib import contextmanager


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early. They wrote nothing, so they can be ignored.
    counts.extend(
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
