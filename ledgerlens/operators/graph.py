"""Graph jobs over the ledger: linked accounts and balance chains.

Both are iterative and distributed. Every round is a few joins and
aggregations, and its result is checkpointed to the cluster's checkpoint
folder, so lineage stays short and a lost executor recomputes one round only.
No group ever expands into all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import nan_to_null
from ledgerlens.operators.runs import partition_count
from ledgerlens.session import checkpoint_dir


def user_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (user, shared key) pairs; wallet and e-mail keys cannot collide."""
    user = F.col("userId").isNotNull()
    wallets = ledger.where(user & F.col("walletId").isNotNull()).select(
        "userId", F.concat(F.lit("w:"), F.col("walletId")).alias("key"))
    emails = ledger.where(user & F.col("email").isNotNull()).select(
        "userId", F.concat(F.lit("e:"), F.col("email")).alias("key"))
    return wallets.union(emails).distinct()


def linked_accounts(ledger: DataFrame) -> DataFrame:
    """Clusters of users linked through a shared wallet or e-mail address.

    One row per user: ``component``, the least user id reachable from it, and
    ``size``, the number of users in that component. Labels start as each
    user's own id and shrink by propagation through shared keys (user to key
    to user) and by pointer jumping (a user adopts its label's label), so the
    number of rounds grows with the logarithm of a component's diameter. It
    stops when a round changes nothing.
    """
    checkpoint_dir(ledger.sparkSession)
    members = user_keys(ledger).checkpoint()
    labels = (ledger.where(F.col("userId").isNotNull()).select("userId").distinct()
              .withColumn("label", F.col("userId")).checkpoint())
    while True:
        key_label = (members.join(labels, "userId")
                     .groupBy("key").agg(F.min("label").alias("key_label")))
        offered = (members.join(key_label, "key")
                   .groupBy("userId").agg(F.min("key_label").alias("offer")))
        step = (labels.join(offered, "userId", "left")
                .select("userId", F.least("label", F.coalesce("offer", "label")).alias("label")))
        parents = step.select(F.col("userId").alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = (step.join(parents, step["label"] == parents["_parent"], "left")
                  .select("userId", F.least("label", F.coalesce("_parent_label", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.withColumnRenamed("label", "_new").join(labels, "userId")
                   .where(F.col("_new") != F.col("label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("userId", F.col("label").alias("component"), "size")


def _stretches(events: DataFrame, links: DataFrame) -> DataFrame:
    """Each event's link and its ``stretch``: the first of the events before it that follow each other in time and by link.

    Node numbers grow by one along a wallet's time order within a slice, the
    node's upper bits. Stretches end with their slice, so no busy wallet is scanned by one task.
    """
    by_time = Window.partitionBy("slice").orderBy("node")
    follows = F.coalesce(F.lag("succ").over(by_time) == F.col("node"), F.lit(False))
    return (events.select("node").join(links, "node", "left")
            .withColumn("slice", F.shiftright("node", 33))
            .withColumn("first", F.when(~follows, F.col("node")))
            .withColumn("stretch", F.last("first", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
            .select("node", "stretch", "succ", "time_ok").checkpoint())


def _ranked(stretches: DataFrame, rounds: int) -> DataFrame:
    """How many events come before each stretch in its chain, and the chain's first stretch, by pointer doubling.

    Takes ``stretch``, its number of ``events`` and the stretch ``prev`` before
    it. After k rounds a stretch knows the one 2^k steps back and the least
    one on the way. A null pointer has reached the start. Pointers left after
    all rounds run in a circle, whose least stretch each of them then knows.
    """
    sizes = stretches.select(F.col("stretch").alias("prev"), F.col("events").alias("before"))
    ranks = (stretches.join(sizes, "prev", "left")
             .select("stretch", "events", F.col("prev").alias("ptr"), F.coalesce("before", F.lit(0)).alias("before"),
                     F.coalesce("prev", "stretch").alias("chain"), F.least("stretch", "prev").alias("least"))
             .checkpoint())
    for _ in range(rounds):
        if ranks.where(F.col("ptr").isNotNull()).isEmpty():
            break
        back = ranks.select(F.col("stretch").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("before").alias("before2"),
                            F.col("chain").alias("chain2"), F.col("least").alias("least2"))
        ranks = (ranks.join(back, "ptr", "left")
                 .select("stretch", "events", F.col("ptr2").alias("ptr"),
                         (F.col("before") + F.coalesce("before2", F.lit(0))).alias("before"),
                         F.coalesce("chain2", "chain").alias("chain"), F.least("least", "least2").alias("least"))
                 .checkpoint())
    return ranks


def wallet_chain_order(ledger: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each wallet's event order rebuilt from balances alone, ignoring timestamps.

    Within a wallet (non-null user and wallet, exact copies once), event ``a``
    is followed by ``b`` when a's closing balance equals b's opening balance
    (compared in cents) and that match is unique both ways; repeated balances
    are ambiguous and break the chain there. A circle of balances is opened at
    its earliest event (then by file and block), which comes first. One row per
    event: its ``chain`` (the id of the chain's first event), ``position`` (0
    for the first), ``chain_length``, and whether the chain order agrees with
    the time order (``time_agrees``: the next event is not earlier).

    Most links lead to the next event in time. Such stretches are counted in
    one scan, and only whole stretches are ranked by pointer doubling.
    """
    checkpoint_dir(ledger.sparkSession)
    ob, nb = nan_to_null("oldBalance"), nan_to_null("newBalance")
    wallet = ["userId", "walletId"]
    in_time = [*wallet, F.col("ts").asc_nulls_last(), "name"]
    events = (ledger.where(F.col("userId").isNotNull() & F.col("walletId").isNotNull())
              .dropDuplicates(["file", "block_no"])
              .select("userId", "walletId", "requestId", "file", "block_no", "ts",
                      F.concat_ws("#", "file", F.col("block_no").cast("string")).alias("name"),
                      F.round(ob * 100).try_cast("long").alias("open_c"),
                      F.round(nb * 100).try_cast("long").alias("close_c"))
              .repartitionByRange(partition_count(ledger, partitions), *in_time).sortWithinPartitions(*in_time)
              .withColumn("node", F.monotonically_increasing_id())
              .checkpoint())
    opens = events.select(*wallet, F.col("open_c").alias("cents"), F.struct("node", "ts").alias("opener"), F.lit(None).alias("closer"))
    closes = events.select(*wallet, F.col("close_c").alias("cents"), F.lit(None).alias("opener"), F.struct("node", "ts").alias("closer"))
    links = (opens.union(closes).where(F.col("cents").isNotNull())
             .groupBy(*wallet, "cents").agg(F.count("opener").alias("opens"), F.count("closer").alias("closes"),
                                            F.max("opener").alias("next"), F.max("closer").alias("this"))
             .where((F.col("opens") == 1) & (F.col("closes") == 1) & (F.col("this.node") != F.col("next.node")))
             .select(F.col("this.node").alias("node"), F.col("next.node").alias("succ"),
                     (F.col("next.ts") >= F.col("this.ts")).alias("time_ok")))

    placed = _stretches(events, links)
    # A link out of a stretch leaves its last event and leads to the first one of another, or of its own.
    sizes = placed.groupBy("stretch").agg(F.count("*").alias("events"))
    jumps = (placed.where(F.col("succ").isNotNull()).select(F.col("succ").alias("node"), F.col("stretch").alias("prev"))
             .join(placed.where(F.col("node") == F.col("stretch")).select("node"), "node")
             .withColumnRenamed("node", "stretch"))
    stretches = sizes.join(jumps, "stretch", "left").checkpoint()
    # No chain leaves its wallet, so none has more stretches than its wallet.
    most = (stretches.join(events.select(F.col("node").alias("stretch"), *wallet), "stretch")
            .groupBy(*wallet).count().agg(F.max("count")).first()[0] or 0)
    ranks = _ranked(stretches, most.bit_length() + 1)
    circles = ranks.where(F.col("ptr").isNotNull()).select("stretch", "least")
    if not circles.isEmpty():
        opened = (stretches.join(circles, "stretch")
                  .withColumn("prev", F.when(F.col("stretch") != F.col("least"), F.col("prev"))).drop("least"))
        ranks = ranks.where(F.col("ptr").isNull()).unionByName(_ranked(opened, most.bit_length() + 1))
    lengths = ranks.groupBy("chain").agg(F.sum("events").alias("chain_length"))
    names = events.select(F.col("node").alias("chain"), F.col("name").alias("chain_name"))
    chains = ranks.join(lengths.join(names, "chain"), "chain").select("stretch", "before", "chain_length", "chain_name", F.col("chain").alias("start"))
    return (events.join(placed, "node").join(chains, "stretch")
            .select("userId", "walletId", "requestId", "file", "block_no", "ts", F.col("chain_name").alias("chain"),
                    (F.col("before") + F.col("node") - F.col("stretch")).alias("position"), "chain_length",
                    # The link that closes a circle leads back to the chain's start and does not count.
                    (F.coalesce("time_ok", F.lit(True)) | F.coalesce(F.col("succ") == F.col("start"), F.lit(False))).alias("time_agrees")))


def wallet_chain_breaks(ledger: DataFrame) -> DataFrame:
    """Events where a wallet's balance chain cannot be continued, and why.

    Within a wallet (non-null user and wallet, exact copies once), an event's
    successors are the other events whose opening balance equals its closing
    balance, and its predecessors those whose closing balance equals its
    opening balance (compared in cents). A chain runs through an event when
    both counts are one. The reasons, one flag each:

    * ``no_next``: no successor, yet the wallet has a later event; an event
      after it was dropped or changed the balance on its own.
    * ``no_prev``: no predecessor, yet the wallet has an earlier event.
    * ``several_next`` / ``several_prev``: the balance repeats, so the order
      cannot be told from balances alone (a reordering cannot be ruled out).
    * ``unknown_balance``: the opening or closing balance is missing.

    The wallet's first event by time is not flagged for ``no_prev``, nor its
    last for ``no_next``. Counts per (wallet, cents) are aggregated before
    they are joined back, so a balance repeated by many events of a hot
    wallet costs one row per side, never the pairs. The deduplicated events
    are checkpointed once, so the ledger is scanned and deduplicated once for
    the three aggregates and the joins.
    """
    checkpoint_dir(ledger.sparkSession)
    ob, nb = nan_to_null("oldBalance"), nan_to_null("newBalance")
    wallet = ["userId", "walletId"]
    events = (ledger.where(F.col("userId").isNotNull() & F.col("walletId").isNotNull())
              .dropDuplicates(["file", "block_no"])
              .select(*wallet, "requestId", "file", "block_no", "ts",
                      F.round(ob * 100).try_cast("long").alias("open_c"),
                      F.round(nb * 100).try_cast("long").alias("close_c"))
              .checkpoint())
    opens = (events.where(F.col("open_c").isNotNull())
             .groupBy(*wallet, F.col("open_c").alias("close_c")).agg(F.count(F.lit(1)).alias("opens")))
    closes = (events.where(F.col("close_c").isNotNull())
              .groupBy(*wallet, F.col("close_c").alias("open_c")).agg(F.count(F.lit(1)).alias("closes")))
    span = events.groupBy(*wallet).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    self_link = F.coalesce(F.col("open_c") == F.col("close_c"), F.lit(False)).cast("long")
    counted = (events.join(opens, [*wallet, "close_c"], "left")
               .join(closes, [*wallet, "open_c"], "left")
               .join(span, wallet)
               .withColumn("successors", F.coalesce("opens", F.lit(0)) - self_link)
               .withColumn("predecessors", F.coalesce("closes", F.lit(0)) - self_link))
    known = F.col("open_c").isNotNull() & F.col("close_c").isNotNull()
    not_last = F.coalesce(F.col("ts") < F.col("last_ts"), F.lit(True))
    not_first = F.coalesce(F.col("ts") > F.col("first_ts"), F.lit(True))
    flags = {
        "no_next": F.col("close_c").isNotNull() & (F.col("successors") == 0) & not_last,
        "no_prev": F.col("open_c").isNotNull() & (F.col("predecessors") == 0) & not_first,
        "several_next": F.col("close_c").isNotNull() & (F.col("successors") > 1),
        "several_prev": F.col("open_c").isNotNull() & (F.col("predecessors") > 1),
        "unknown_balance": ~known,
    }
    flagged = counted.select(*wallet, "requestId", "file", "block_no", "ts",
                             F.when(F.col("close_c").isNotNull(), F.col("successors")).alias("successors"),
                             F.when(F.col("open_c").isNotNull(), F.col("predecessors")).alias("predecessors"),
                             *[c.alias(n) for n, c in flags.items()])
    return flagged.where(" OR ".join(flags))
