"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet beside the session's checkpoints and read it back.

    What follows neither recomputes ``df`` nor depends on any one executor.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/skiplens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_for(docs: DataFrame, text_col: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the texts make together."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, math.ceil(total / part_bytes))
