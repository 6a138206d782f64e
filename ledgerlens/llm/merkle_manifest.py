"""A Merkle manifest of a dataset: a digest for every row, one root for all, and the proof that ties them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored

FANOUT = 8
BLOCK_LEVELS = 3
OWN = "_"  # stands for the node itself in the text of its run


def leaf(*values: Column | str) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value, or a dash if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda node, run: F.sha2(F.replace(run, F.lit(OWN), node), 256))


def siblings(proof: Column | str) -> Column:
    """The digests of a proof without the places of the node itself, from the leaf's level up."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def _parents(nodes: Column | str) -> Column:
    """One node for every ``FANOUT`` neighbours, the last ones perhaps fewer."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), ""), 256))


def _run(nodes: Column | str, at: Column) -> Column:
    """The run that holds the node at a place from 0, with a mark instead of this node."""
    before = at % FANOUT
    return F.concat(F.array_join(F.slice(nodes, at - before + 1, before), ""), F.lit(OWN),
                    F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - before), ""))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the row's number from 0 within its ``part``, and ``size``, the rows of that part.

    Rows are sorted by part and order into ranges, so a large part is spread over
    many tasks; only the sizes of the ranges meet to tell where each one starts.
    The rows are stored before that, as sorting reads them twice, and the ranges
    after it, because sorting anew may cut them elsewhere.
    """
    ranges = stored(stored(rows, "manifest-rows").repartitionByRange("part", *order).withColumn("range", F.spark_partition_id()), "manifest-ranges")
    whole, earlier = Window.partitionBy("part"), Window.partitionBy("part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("part", "range").agg(F.count("*").alias("n"))
              .select("part", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("size")))
    own = F.row_number().over(Window.partitionBy("part", "range").orderBy(*order)) - 1
    return ranges.withColumn("place", own).join(starts, ["part", "range"]).withColumn("place", F.col("start") + F.col("place")).drop("start", "range")


def exchange(blocks: DataFrame) -> DataFrame:
    """Give every block the proof from its own node up to the root of its part: part, block, root and proof.

    Takes part, block (numbered from 0 within the part), blocks (their number)
    and node. In each round, blocks whose numbers differ in one digit to the base
    ``FANOUT`` swap the roots of their subtrees, so every block hashes its next
    ancestor itself and no pass back down is needed. A subtree at the end that has
    too few blocks to swap with everyone lets its last block answer for the rest.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    state = blocks.withColumn("proof", F.array().cast("array<string>"))
    span = 1
    while span < most:
        busy, done = state.where(F.col("blocks") > span), state.where(F.col("blocks") <= span)
        seat = F.col("block") % span
        answers = F.when(F.col("block") == F.col("blocks") - 1, F.sequence(seat, F.lit(span - 1).cast("long"))).otherwise(F.array(seat))
        sent = busy.withColumn("seat", F.explode(answers)).withColumns({
            "above": F.expr(f"block div {span * FANOUT}"), "own": F.col("seat") == seat})
        met = sent.groupBy("part", "blocks", "above", "seat").agg(F.array_sort(F.collect_list(F.struct("block", "node", "own", "proof"))).alias("run"))
        text = F.array_join(F.transform("run", lambda m: F.when(m["block"] == F.col("me.block"), OWN).otherwise(m["node"])), "")
        state = (met.select("part", "blocks", "run", F.explode(F.filter("run", lambda m: m["own"])).alias("me"))
                 .select("part", "blocks", F.col("me.block").alias("block"), F.col("me.node").alias("node"), F.col("me.proof").alias("proof"), text.alias("text"))
                 .select("part", "block", "blocks", F.sha2(F.replace("text", F.lit(OWN), "node"), 256).alias("node"),
                         F.concat("proof", F.array("text")).alias("proof"))
                 .unionByName(done))
        span *= FANOUT
    return state.select("part", "block", F.col("node").alias("root"), "proof")


def blocks_of(rows: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Neighbouring leaves of a part in one row: part, block, size, their rows, and nodes_0 and up, the nodes by level.

    A block has ``FANOUT`` to the power of ``levels`` leaves and all nodes up to
    its own; a part of one block stops as soon as a single node is left.
    """
    most = FANOUT ** levels
    placed = numbered(rows, order).withColumn("block", F.expr(f"place div {most}"))
    blocks = (placed.groupBy("part", "block", "size").agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("leaves"))
              .select("part", "block", "size", F.col("leaves.row").alias("rows"), F.col("leaves.leaf").alias("nodes_0")))
    for level in range(levels):
        nodes = F.col(f"nodes_{level}")
        blocks = blocks.withColumn(f"nodes_{level + 1}", F.when((F.col("size") > most) | (F.size(nodes) > 1), _parents(nodes)))
        blocks = blocks.withColumn(f"nodes_{level + 1}", F.coalesce(f"nodes_{level + 1}", F.array().cast("array<string>")))
    return stored(blocks, "manifest-blocks")


def manifest(rows: DataFrame, digest: str, part_col: str, order_col: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest, as ``leaf`` makes it.

    The leaves of each value of ``part_col`` form a tree in the order of
    ``order_col`` (null first, ties by digest): while several nodes remain, every
    eight neighbours are hashed together. The roots of these trees, ordered by
    their part with null first, form the tree of the whole dataset the same way.
    ``folded`` leads from a digest and its proof to the root, so a row can be
    verified without the others. A proof holds the runs on the way up, with a mark
    where the node itself belongs.

    All columns of the input are kept; one with a new name is replaced. Repeated
    rows are leaves of their own. An empty table has no root.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    leaves = rows.select(part.alias("part"), F.col(order_col).alias("at"), F.col(digest).alias("leaf"), F.struct(*kept).alias("row"))
    blocks = blocks_of(leaves, ["at", "leaf"], block_levels)
    own = stored(exchange(_tops(blocks, block_levels)), "manifest-proofs")
    subroots = own.where("block = 0").select(F.lit("").alias("part"), F.col("part").alias("at"), F.col("root").alias("leaf"), F.struct("part").alias("row"))
    parts = blocks_of(subroots, ["at"], block_levels)
    top = _proven(parts, exchange(_tops(parts, block_levels)), block_levels).select("row.part", "root", F.col("proof").alias("upper"))
    proofs = own.withColumnRenamed("root", "subroot").join(top, "part").withColumn("proof", F.concat("proof", "upper")).drop("upper")
    return _proven(blocks, proofs, block_levels).select("row.*", "subroot", "root", "proof")


def _tops(blocks: DataFrame, levels: int) -> DataFrame:
    """Each block's own node: the only one on the highest level that has any."""
    node = F.coalesce(*(F.get(f"nodes_{level}", F.lit(0)) for level in range(levels, -1, -1)))
    return blocks.select("part", "block", F.expr(f"(size + {FANOUT ** levels - 1}) div {FANOUT ** levels}").alias("blocks"), node.alias("node"))


def _proven(blocks: DataFrame, proofs: DataFrame, levels: int) -> DataFrame:
    """The rows of the blocks, each with the proof within its block followed by that of the block, and its other columns."""
    def way(row: Column, at: Column) -> Column:
        runs = (F.when(F.size(f"nodes_{level + 1}") > 0, F.array(_run(F.col(f"nodes_{level}"), F.floor(at / FANOUT ** level).cast("int"))))
                for level in range(levels))
        return F.struct(row.alias("row"), F.concat(*(F.coalesce(r, F.array().cast("array<string>")) for r in runs)).alias("way"))

    found = blocks.join(proofs, ["part", "block"])
    others = [c for c in proofs.columns if c not in ("part", "block", "proof")]
    return (found.select(*others, "proof", F.explode(F.transform("rows", way)).alias("found"))
            .select(*others, "found.row", F.concat("found.way", "proof").alias("proof")))
