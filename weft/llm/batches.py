"""Batch sizes for operators that hand whole texts to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS, BYTES = 1000, 4 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` itself, after lowering its session's Arrow batches to ``ROWS`` and ``BYTES``.

    Spark's defaults are made for narrow rows. Ten thousand texts at once fill a worker, and both
    the executor and the worker hold a copy.
    """
    conf = docs.sparkSession.conf
    for key, most in (("maxRecordsPerBatch", ROWS), ("maxBytesPerBatch", BYTES)):
        name = f"spark.sql.execution.arrow.{key}"
        now = int(conf.get(name).removesuffix("b"))
        if not 0 < now <= most:
            conf.set(name, str(most))
    return docs
