"""Broadcast fitted models to Python workers."""

import pickle
from collections.abc import Callable

import zstandard
from pyspark import cloudpickle
from pyspark.sql import SparkSession


class _DeferredCall:
    """Unpickles to the result of a call, so a Python worker deserializes a model once and keeps no second copy."""

    def __init__(self, func: Callable, arg):
        self._call = func, (arg,)

    def __reduce__(self):
        return self._call


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a getter for use in tasks. Tasks must not mutate the model.

    Unlike a plain broadcast, this also serializes the model's class, so executors do not need the package installed.
    The payload is compressed because every executor stores it on disk.
    """
    payload = zstandard.compress(cloudpickle.dumps(model))
    broadcast = spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, _DeferredCall(zstandard.decompress, payload))
    )
    return lambda: broadcast.value
