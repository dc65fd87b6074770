"""A Merkle manifest of a dataset: one root hash for all rows, and for each row the proof that it belongs to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

FAN = 8  # nodes that share a parent
TOP = -1  # the tree above the groups' own trees

# Eight leaves of one parent climb together, because they share everything above it.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT node AS run, parent, slot, folded, CAST('' AS STRING) AS proof, IF(is_subroot, hash, NULL) AS subroot, hash AS root
  FROM {runs}
  UNION ALL
  SELECT
    run, up.parent, up.slot,
    transform(folded, own -> sha2(concat(
      array_join(slice(up.children, 1, climb.slot), ''), own, array_join(slice(up.children, climb.slot + 2, 8), '')), 256)),
    concat(proof, array_join(slice(up.children, 1, climb.slot), ''), array_join(slice(up.children, climb.slot + 2, 8), '')),
    coalesce(subroot, IF(up.is_subroot, up.hash, NULL)), up.hash
  FROM climb JOIN {nodes} AS up ON climb.parent = up.node
)
SELECT run, folded, proof, subroot, root FROM climb WHERE parent IS NULL
"""


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the value as text; a null is a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Store the rows with their place in the given order, from 0, as ``at``; no task sorts more than its share."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the number of the partition and, in its lower 33 bits, the row's place there.
    rows = stored(ordered.withColumn("place", F.monotonically_increasing_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("n_part"))
        .select("part", F.coalesce(F.sum("n_part").over(before), F.lit(0)).alias("start"))
    )
    # One row per partition.
    placed = rows.join(F.broadcast(starts), F.shiftright("place", 33) == F.col("part"))
    return placed.withColumn("at", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("place", "part", "start")


def _linked(nodes: DataFrame, level: int, trees: int) -> DataFrame:
    """Name each node of a level, and its parent: one level up, or for a tree's last node in the tree of the trees."""
    last = F.col("left") == 1
    seat = F.when(last, F.col("tree")).otherwise(F.col("place"))
    up = F.when(~last, F.concat_ws(".", "tree", F.lit(level + 1), F.floor(seat / FAN)))
    if trees > 1:
        up = up.when(F.col("tree") != TOP, F.concat_ws(".", F.lit(TOP), F.lit(1), F.floor(seat / FAN)))
    return nodes.withColumns({
        "node": F.concat_ws(".", "tree", F.lit(level), "place"), "parent": up, "slot": (seat % FAN).cast("int"),
        "is_subroot": last & (F.col("tree") != TOP),
    })


def _raised(nodes: DataFrame) -> DataFrame:
    """The level above: every eight consecutive nodes of a tree become the hash of their hashes."""
    children = F.array_sort(F.collect_list(F.struct("place", "hash")))["hash"]
    return (
        nodes.filter("left > 1").groupBy("tree", F.ceil(F.col("left") / FAN).alias("left"), F.floor(F.col("place") / FAN).alias("place"))
        .agg(children.alias("children")).withColumn("hash", F.sha2(F.array_join("children", ""), 256))
    )


def build_manifest(docs: DataFrame, leaf: Column, found: Column | None = None, id_col: str = "doc_id", group_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Hash all rows into one tree per group and the groups' roots into one root; returns the stored runs and nodes.

    ``leaf`` is the hash of a row as it should be, ``found`` that of the copy to check (by default the same). Leaves
    stand in order of their id, null first, then of their hash. Every node row names its parent. ``runs`` holds the
    lowest nodes with their leaves as ``members``, ``nodes`` all others. A null group is a group of its own and comes
    first. Repeated rows are separate leaves. An empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.concat(F.lit("="), group_col), F.lit("")).alias("name"),
        leaf.alias("leaf"), (leaf if found is None else found).alias("found"),
    )
    leaves = _numbered(rows, "name", "doc_id", "leaf")
    groups = leaves.groupBy("name").agg(F.min("at").alias("first"), F.count("*").alias("left"))
    trees = stored(_numbered(groups, "name").withColumnRenamed("at", "tree"))
    size = trees.agg(F.count("*").alias("trees"), F.max("left").alias("left")).first()

    members = F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "found")))
    placed = leaves.join(trees, "name").withColumn("place", F.col("at") - F.col("first"))
    alone = F.col("alone")
    around = lambda i: (F.array_join(F.slice("leaves", 1, i), ""), F.array_join(F.slice("leaves", i + 2, FAN), ""))
    own = F.transform("members", lambda m, i: F.when(alone, m["found"]).otherwise(F.sha2(F.concat(around(i)[0], m["found"], around(i)[1]), 256)))
    first = (
        placed.groupBy("tree", (F.col("left") == 1).alias("alone"), F.ceil(F.col("left") / FAN).alias("left"), F.floor(F.col("place") / FAN).alias("place"))
        .agg(members.alias("members")).withColumn("leaves", F.col("members.leaf"))
        .withColumn("hash", F.when(alone, F.col("leaves")[0]).otherwise(F.sha2(F.array_join("leaves", ""), 256)))
        .withColumn("folded", own).drop("leaves", "alone")
    )
    runs = stored(_linked(first, 1, size.trees))
    below = runs.select("tree", "left", "place", "hash")
    levels, subroots, height, left = [], [below.filter("left = 1")], 1, -(-(size.left or 0) // FAN)
    while left > 1:  # an eighth as many nodes each time
        height, left = height + 1, -(-left // FAN)
        levels.append(stored(_linked(_raised(below), height, size.trees)))
        below = levels[-1].select("tree", "left", "place", "hash")
        subroots.append(below.filter("left = 1"))
    below = subroots[0]
    for more in subroots[1:]:
        below = below.unionByName(more)
    below = below.select(F.lit(TOP).cast("long").alias("tree"), F.lit(size.trees).cast("long").alias("left"), F.col("tree").alias("place"), "hash")
    height, left = 0, size.trees
    while left > 1:
        height, left = height + 1, -(-left // FAN)
        levels.append(stored(_linked(_raised(below), height, size.trees)))
        below = levels[-1].select("tree", "left", "place", "hash")
    nodes = runs.select("node", "parent", "slot", "is_subroot", "hash", F.lit(None).cast("array<string>").alias("children")).limit(0)
    for level in levels:
        nodes = nodes.unionByName(level.select(nodes.columns))
    return runs, nodes


def verify_rows(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climb from every leaf to the root, and compare the root with what the copy's hash gives on that way.

    Returns one row per leaf: ``doc_id``, ``leaf``, ``subroot`` (its group's), ``root``, ``proof`` (the hashes beside
    its way, from below and from left to right), ``folded_root`` and ``verified``.
    """
    spark = runs.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the rows of all levels count, and they grow with the data
    try:
        climbed = stored(spark.sql(CLIMB, runs=runs, nodes=nodes))
    finally:
        spark.conf.set(limit, before)
    own = F.array_join(F.transform(F.filter("members", lambda m: m["place"] != F.col("member.place")), lambda m: m["leaf"]), "")
    return (
        runs.select("node", "members").join(climbed, F.col("node") == F.col("run"))
        .select("*", F.posexplode("members").alias("at", "member"))
        .select(
            "member.doc_id", "member.leaf", "subroot", "root", F.concat(own, "proof").alias("proof"),
            F.col("folded")[F.col("at")].alias("folded_root"), (F.col("folded")[F.col("at")] == F.col("root")).alias("verified"),
        )
    )
