"""Tokenizer files as broadcast bytes, so that only the machine that plans a job needs the file."""

from __future__ import annotations

from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# A vocabulary file is a few MB; anything larger than this isn't one.
MAX_BYTES = 64 << 20


def share_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the content of a local file of at most ``MAX_BYTES``."""
    if Path(path).stat().st_size > MAX_BYTES:
        raise ValueError(f"{path} is larger than {MAX_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
