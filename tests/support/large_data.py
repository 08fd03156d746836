"""Lower all size thresholds so small inputs exercise the salting, sharding and shuffle paths."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

_LIMIT_OVERRIDES = {
    "carewalk.operators.skew.MAX_BROADCAST_ROWS": 0,
    "carewalk.operators.skew.MIN_TASK_ROWS": 1,
    "carewalk.operators.skew.MIN_HOT_ROWS": 3,
    "carewalk.operators.frontier.SMALL_LAYER_ROWS": 0,
    "carewalk.operators.similarity.SHARD_ROWS": 3,
    "carewalk.operators.sketches.REACH_HUBS": 3,
    "carewalk.operators.walks.GROUPS_PER_PASS": 2,
    "carewalk.models.recommendations.HEAD_SIZE": 13,
    "carewalk.models.recommendations.PAGE_SIZE": 4,
    "carewalk.sources.store.SMALL_LAYER_ROWS": 0,
}
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        for target, limit in _LIMIT_OVERRIDES.items():
            patch.setattr(target, limit)
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
        try:
            yield
        finally:
            spark.conf.unset(_BROADCAST_THRESHOLD_KEY)
