"""Starting a streaming query with settings that apply to that query only.

Spark runs each streaming query on its own copy of the session, taken when the query starts. Settings
made just before `start()` and restored right after therefore reach the query but not the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

# Inferring constraints over the wide projections of typed log text grows without bound in
# incremental plans; these streams filter explicitly and join nothing that could use inferred filters.
STREAM_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}


def start_with(spark: SparkSession, start: Callable[[], StreamingQuery], settings=STREAM_SETTINGS) -> StreamingQuery:
    previous = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
