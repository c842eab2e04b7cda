"""Materialising intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared checkpoint folder, cutting its lineage.

    An eager checkpoint writes the rows while computing them (one pass, no cache needed).  Later
    plans start from the checkpoint files, so they stay shallow, and a lost executor recomputes
    from the checkpoint, not from the sources.
    """
    return df.checkpoint(eager=True)
