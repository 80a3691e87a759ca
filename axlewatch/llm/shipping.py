"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions, which Spark's own broadcast would pickle by reference."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
