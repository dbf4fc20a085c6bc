"""Keyed table upkeep: upserts, conditional updates and nested projection.

Tables are immutable Parquet folders, so an upsert is a DataFrame
(anti-join plus union, or a null-safe outer join) that the caller writes to
a new location, or over the old content with ``sources.releases.replace_table``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The updates of an upsert hold one key more than once."""


def _key_condition(keys: list[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def check_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise DuplicateKeyError when a key occurs twice (one aggregation, one row fetched)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"repeated key in updates: {dup[0].asDict()}")


def upsert_rows(target: DataFrame, updates: DataFrame, keys: list[str],
                check_unique: bool = True) -> DataFrame:
    """Target rows whose key is not among the updates, plus every update row.

    Keys match null-safely (NULL matches NULL). Applying the same updates
    again gives the same table.
    """
    if check_unique:
        check_unique_keys(updates, keys)
    u_keys = updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys])
    kept = target.join(u_keys, _key_condition(keys, "__u_"), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_columns(target: DataFrame, patch: DataFrame, keys: list[str],
                   insert: bool = False) -> DataFrame:
    """Sets the patch's columns on rows matched by key; other columns keep their values.

    A NULL in the patch sets NULL. With ``insert`` unmatched patch keys become
    new rows whose other columns are NULL. A key repeated in the patch is refused.
    """
    check_unique_keys(patch, keys)
    set_cols = [c for c in patch.columns if c not in keys]
    p = patch.select(*[F.col(k).alias(f"__p_{k}") for k in keys],
                     *[F.col(c).alias(f"__p_{c}") for c in set_cols],
                     F.lit(True).alias("__patched"))
    cond = _key_condition(keys, "__p_")
    joined = target.withColumn("__in_target", F.lit(True)).join(
        p, cond, "full" if insert else "left")
    hit = F.coalesce(F.col("__patched"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(F.col("__in_target").isNull(), F.col(f"__p_{c}"))
                       .otherwise(F.col(c)).alias(c))
        elif c in set_cols:
            out.append(F.when(hit, F.col(f"__p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_where(df: DataFrame, condition: Column, values: dict) -> DataFrame:
    """Sets ``values`` (column -> literal or Column) on rows meeting ``condition``."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({
        c: F.when(cond, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c))
        for c, v in values.items()
    })


def project_nested(df: DataFrame, keep: list[str], arrays: dict[str, tuple[str, list[str]]]
                   ) -> DataFrame:
    """Keeps ``keep`` columns and, for each output name -> (array column, fields),
    reduces every element of the array to those fields. Order, duplicates,
    ``[]`` and NULL are kept as they are."""
    def reducer(fields):
        return lambda x: F.struct(*[x.getField(f).alias(f) for f in fields])

    cols = [F.col(c) for c in keep]
    for name, (src, fields) in arrays.items():
        cols.append(F.transform(F.col(src), reducer(fields)).alias(name))
    return df.select(*cols)
