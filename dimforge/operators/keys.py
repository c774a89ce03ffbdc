"""Key management: one surviving row per key, dense surrogate ids, lookups and
insert-if-absent merges.

Design notes for large inputs:

* ``first_row_per_key`` is an aggregation, not a window.  The minimum of a struct
  is combined map-side, so a key that holds a third of all rows is reduced inside
  each input partition before the shuffle instead of landing whole in one task.
* ``dense_ids`` numbers rows 1..n in a total order without a single-partition
  window: rows are range-partitioned on the order, each partition is sorted and
  numbered locally, the partition sizes (one row per partition, a proven bound)
  are summed into offsets, and offset plus local position is the global rank.
  The ranged rows are materialized first, so both passes see the same partitioning
  even if the range boundaries (from sampling) would differ on a recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import sort_nulls_last

_POSITION_BITS = 33  # monotonically_increasing_id: partition index above, row index below


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize to the shared checkpoint folder, cutting lineage."""
    return df.checkpoint(eager=True)


def first_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                      carry: Sequence[str] = ()) -> DataFrame:
    """One whole row per key: the row that sorts first by ``order`` (ascending, NULLs
    last, strings by code point).  ``carry`` columns ride along from that row without
    taking part in the order.  Rows equal on ``order`` are interchangeable."""
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    for j, c in enumerate(carry):
        fields.append(F.col(c).alias(f"_c{j}"))
    best = df.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in key]
    out += [F.col(f"_best._v{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_best._c{j}").alias(c) for j, c in enumerate(carry)]
    return best.select(*out)


def dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str, start: int = 1,
              materialize: Callable[[DataFrame], DataFrame] = checkpoint) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... in ascending ``order``
    (NULLs last).  Equal to a global row_number, computed without one task seeing
    all rows.  The number of partitions is left to adaptive execution, so a few rows
    end up in one or two, however large the tables they came from."""
    cols = [c if isinstance(c, Column) else F.col(c) for c in order]
    sort = sort_nulls_last(cols)
    ranged = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    first = F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    out_cols = [c for c in df.columns]
    return numbered.select(
        (first.cast("bigint") + F.col("_offset") + local).alias(id_col), *out_cols
    )


def left_lookup(rows: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                id_col: str, null_safe: bool = False) -> DataFrame:
    """Resolve natural keys to a surrogate id with a left join; a miss gives NULL.

    ``on`` pairs a column of ``rows`` with a column of ``dim``.  Only the key and id
    columns of the dimension take part, so the build side stays narrow; the join
    strategy (broadcast or shuffled, with skew splitting) is left to adaptive
    execution, which sees the real sizes.  ``null_safe`` makes NULL match NULL.
    """
    dim_cols = [d for _, d in on]
    aliases = {d: f"_lk_{i}" for i, d in enumerate(dim_cols)}
    right = dim.select(*[F.col(d).alias(aliases[d]) for d in dim_cols], F.col(id_col))
    conds = []
    for r, d in on:
        left_c, right_c = rows[r], right[aliases[d]]
        conds.append(left_c.eqNullSafe(right_c) if null_safe else left_c == right_c)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = rows.join(right, cond, "left")
    return joined.drop(*aliases.values())


def insert_if_absent(stored: DataFrame, candidates: DataFrame, key: Sequence[str],
                     id_col: str, order: Sequence[str] | None = None,
                     materialize: Callable[[DataFrame], DataFrame] = checkpoint) -> DataFrame:
    """Rows of ``candidates`` whose natural key (NULL-equal) is not yet stored, with
    ids continuing after the stored maximum in ascending key order.  The stored row
    always wins; candidates must already hold one row per key."""
    cond = None
    for k in key:
        c = candidates[k].eqNullSafe(stored[k])
        cond = c if cond is None else cond & c
    new = candidates.join(stored.select(*key), cond, "left_anti")
    top = stored.agg(F.max(id_col)).first()[0] or 0
    return dense_ids(new, list(order or key), id_col, start=top + 1, materialize=materialize)
