"""What Python workers need before they take whole documents."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitchside.session import ship_package

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARKS_OWN = "67108864b"
_FOR_TEXTS = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package, and have texts sent in batches of about 4 MB.

    A worker holds several copies of a batch while it works. The session's own
    setting is kept if it isn't Spark's default.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES, _SPARKS_OWN) == _SPARKS_OWN:
        spark.conf.set(_BATCH_BYTES, _FOR_TEXTS)
