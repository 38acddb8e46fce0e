"""Bounded training samples for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all if fewer.

    Rows are chosen by a hash of their id, so that a rerun and every partition
    layout give the same sample. Rows with a null label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for value, n in counts for x in (value, min(1.0, per_label / n))])
    uniform = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    return rows.where(uniform < shares[F.col(label)])
