"""Test block-based gradient boosting against MLlib's implementation."""

import os
import uuid
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from staylake.scratch import RollingCheckpoint, checkpoint


@contextmanager
def counting_jobs(spark):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def build_equivalent_mllib_estimator(estimator):
    return GBTRegressor(
        **{param.name: value for param, value in estimator.extractParamMap().items()}
    )


def collect_predictions(model, df):
    return np.array(
        model.transform(df).orderBy("id").select("prediction").collect()
    ).ravel()


def test_rolling_checkpoint_survives_cache_eviction_and_deletes_old_checkpoints(spark):
    rdd = spark.sparkContext.parallelize([0, 100], 2)
    states = []

    def count_checkpoints():
        checkpoint_paths = filter(None, (state.getCheckpointFile() for state in states))
        return sum(os.path.exists(urlparse(path).path) for path in checkpoint_paths)

    with RollingCheckpoint(spark, 2) as checkpointer:
        for step in range(1, 8):
            states.append(rdd := rdd.map(lambda x: x + 1))
            checkpointer.keep(rdd)
            assert rdd.collect() == [step, 100 + step]
            assert (step > 1) <= count_checkpoints() <= 2
            rdd.unpersist(blocking=True)
    assert count_checkpoints() == 0
