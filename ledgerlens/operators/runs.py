"""Ordered scans over groups of any size.

Several audit rules look at a row's neighbour in a group's history: the next
opening balance of a wallet, the previous overdraft state, a running count. A
plain ``Window.partitionBy(group)`` puts each group in one task, so one busy
wallet would serialise the whole job. Here a group's ordered rows are cut into
contiguous *runs* by range partitioning on (group, order): Spark samples the
keys, so a hot group spreads over many runs while small groups share one. Each
rule is computed inside a run with an ordinary window, and the few rows at run
edges are stitched together with a second window over one summary row per run.
Results are identical to a single ordered pass over each group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import nulls_last_key
from ledgerlens.session import checkpoint_dir

RUN = "_run"


def partition_count(df: DataFrame, partitions: int | None) -> int:
    """The given number of partitions, else that of the session's shuffles."""
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               partitions: int | None = None) -> DataFrame:
    """Add ``_run``: the index of a contiguous, ordered slice of each group.

    Rows are range partitioned on the group keys and the order keys (all
    ascending, nulls last), so run numbers grow along each group's order.
    The tagged rows are checkpointed to the cluster's checkpoint folder. Range
    bounds come from sampling, so every branch of a plan must see the run
    numbers of one and the same partitioning; materialising them once
    guarantees that, and cuts the lineage so a lost executor recomputes from
    the checkpoint rather than resampling.
    """
    checkpoint_dir(df.sparkSession)
    sort = [F.col(c).asc_nulls_last() for c in (*keys, *order)]
    tagged = (df.repartitionByRange(partition_count(df, partitions), *sort)
                .withColumn(RUN, F.spark_partition_id()))
    return tagged.checkpoint(eager=True)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                 lead: Mapping[str, str] | None = None,
                 lag: Mapping[str, str] | None = None,
                 running_count: Mapping[str, Column] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Attach neighbour values and running counts along each group's order.

    ``lead`` maps an output column to the source column of the *next* row of the
    group (null for the last row); ``lag`` likewise for the *previous* row.
    ``running_count`` maps an output column to a boolean condition and yields
    the number of rows up to and including this one where it holds.
    Groups are the distinct values of ``keys`` (nulls included); order is
    ``order`` ascending with nulls last. Ties must be exact copies, whose
    neighbours are then interchangeable.
    """
    lead, lag, running_count = dict(lead or {}), dict(lag or {}), dict(running_count or {})
    order_cols = [F.col(c).asc_nulls_last() for c in order]
    sort_key = F.struct(*nulls_last_key(*order))

    runs = range_runs(df, keys, order, partitions)
    for out, cond in running_count.items():
        runs = runs.withColumn(f"_hit_{out}", F.coalesce(cond, F.lit(False)).cast("long"))

    w = Window.partitionBy(*keys, RUN).orderBy(*order_cols)
    scanned = runs
    if lead:
        scanned = scanned.withColumn("_has_next", F.lead(F.lit(True)).over(w).isNotNull())
    if lag:
        scanned = scanned.withColumn("_has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    for out, src in lead.items():
        scanned = scanned.withColumn(f"_in_{out}", F.lead(src).over(w))
    for out, src in lag.items():
        scanned = scanned.withColumn(f"_in_{out}", F.lag(src).over(w))
    for out in running_count:
        scanned = scanned.withColumn(
            f"_in_{out}",
            F.sum(f"_hit_{out}").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # One row per run: its first and last values and its counts.
    aggs = []
    if lead:
        aggs.append(F.min_by(F.struct(*[F.col(s).alias(o) for o, s in lead.items()]), sort_key)
                    .alias("_head"))
    if lag:
        aggs.append(F.max_by(F.struct(*[F.col(s).alias(o) for o, s in lag.items()]), sort_key)
                    .alias("_tail"))
    for out in running_count:
        aggs.append(F.sum(f"_hit_{out}").alias(f"_n_{out}"))
    summary = runs.groupBy(*keys, RUN).agg(*aggs)
    wr = Window.partitionBy(*keys).orderBy(RUN)
    edge_cols = [*keys, RUN]
    if lead:
        summary = summary.withColumn("_next_head", F.lead("_head").over(wr))
        edge_cols.append("_next_head")
    if lag:
        summary = summary.withColumn("_prev_tail", F.lag("_tail").over(wr))
        edge_cols.append("_prev_tail")
    for out in running_count:
        summary = summary.withColumn(
            f"_before_{out}",
            F.coalesce(F.sum(f"_n_{out}").over(wr.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)))
        edge_cols.append(f"_before_{out}")
    # Rename the summary's keys so the join of a table with its own summary is
    # unambiguous.
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    summary = summary.select(*renamed, F.col(RUN).alias("_key_run"), *edge_cols[len(keys) + 1:])
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = scanned.join(summary, [*cond, F.col(RUN) == F.col("_key_run")], "left")

    out_cols: list[Column] = []
    for out in lead:
        out_cols.append(F.when(F.col("_has_next"), F.col(f"_in_{out}"))
                        .otherwise(F.col("_next_head")[out]).alias(out))
    for out in lag:
        out_cols.append(F.when(F.col("_has_prev"), F.col(f"_in_{out}"))
                        .otherwise(F.col("_prev_tail")[out]).alias(out))
    for out in running_count:
        out_cols.append((F.col(f"_in_{out}") + F.col(f"_before_{out}")).alias(out))
    return joined.select(*df.columns, *out_cols)
