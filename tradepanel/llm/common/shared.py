"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. Plain pickle would store its class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` to tasks. Each Python worker deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
