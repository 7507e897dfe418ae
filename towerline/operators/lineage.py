"""Materialising intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from towerline.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used where rows that were costly to compute feed two branches: without it
    each branch would compute them again.  A lost executor does not replay the
    chain either.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
