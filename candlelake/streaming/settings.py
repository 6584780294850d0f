"""Session settings that a stream takes over when it starts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE = "spark.sql.streaming.stateStore."


@contextmanager
def micro_batch_settings(spark: SparkSession) -> Iterator[None]:
    """Start a stream inside it, so that the cost of a micro-batch does not grow with the state.

    State is kept on the executors' disks, and a micro-batch stores only what it
    changed; in memory, each one would copy all keys seen so far.  Micro-batches are
    small, so one partition per core is enough.  A stream keeps the settings that it
    started with, also after a restart from its checkpoint; the session gets its own back.
    """
    wanted = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        _STATE + "rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
