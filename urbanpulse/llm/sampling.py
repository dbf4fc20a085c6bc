"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 31


def labelled_sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows (doc_id, label), those whose ids have the smallest hashes.

    Rows are first thinned by their hash to little more than are wanted, so what is sorted does
    not grow with the table.
    """
    known = labels.count()
    share = min(1.0, (rows + 6 * rows ** 0.5 + 100) / max(known, 1))
    order = F.xxhash64("doc_id")
    return (labels.filter(F.pmod(order, F.lit(_RANGE)) <= int(share * _RANGE))
            .orderBy(F.pmod(order, F.lit(_RANGE)), order, "doc_id", "label").limit(rows))
