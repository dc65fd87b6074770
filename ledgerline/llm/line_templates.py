"""Drop lines that recur across documents, recognised by a log-template tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialize, stored

DEPTH = 2  # leading tokens that choose a leaf, after the token count
BEYOND = 2  # constant tokens that a template needs besides those
MIN_DOCS = 10  # a template in as many documents is boilerplate
BLANKS = " \t\x0b\x0c\r"


def _masked_lines(text: Column) -> Column:
    """The lines of a text with every number replaced by 0: numbers are variable fields from the start."""
    return F.split(F.regexp_replace(text, "[0-9]+", "0"), "\n")


def _tokens(line: Column) -> Column:
    return F.split(line, r"[\x20\x09\x0B-\x0D]+")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove lines whose template recurs in ``min_docs`` documents or more; the first document keeps its line.

    A line's path in the tree is its token count and its first two tokens. In a leaf that enough documents
    reach, tokens that many of its lines share at the same place, next to the same neighbour, are constant, and the
    others are variable fields. Lines with the same constants, at least two thirds of their tokens and two besides the
    first two, are one template. Every other line is a template of its own, up to its numbers. Votes are counted on
    the cluster, so the outcome does not depend on the order of lines, and a line found everywhere weighs no more than a row.

    Returns one row per input row: ``doc_id``, ``text`` without the dropped lines, ``n_lines`` and ``n_dropped``.
    The document with the smallest id keeps the lines of a template, so no content vanishes. A copy of other
    documents can be left with an empty text; a null text stays null. Blank lines stay. Repeated rows are treated
    alike. An empty table gives no rows. The columns named in ``carry`` come back in a struct ``carried``.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *carried)
    # Stored once: the counts read its narrow columns only, and no text is cut into lines again until the end.
    line = F.btrim("line", F.lit(BLANKS))
    lines = stored(
        docs.select("doc_id", F.explode(F.array_distinct(_masked_lines(F.col("text")))).alias("line"))
        .select("doc_id", line.alias("line")).filter("line <> ''").withColumn("tokens", _tokens(F.col("line")))
        .select("doc_id", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, DEPTH)).alias("leaf"),
                F.xxhash64("line").alias("line_key"), "line")
    )
    placed = stored(
        lines.select("doc_id", "leaf", "line_key").join(_templates(lines, min_docs), ["leaf", "line_key"])
    )
    # Stored, so that a template found everywhere doesn't tie the join to the partitions of the count.
    recurring = stored(
        placed.select("leaf", "template", "doc_id").distinct().groupBy("leaf", "template")
        .agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_doc")).filter(F.col("docs") >= min_docs)
    )
    hits = (
        placed.join(recurring, ["leaf", "template"]).filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy(F.col("doc_id").alias("hit")).agg(F.collect_set("line_key").alias("drop"))
    )
    # The edits grow with the corpus, so they are merged with it at every size rather than broadcast while small.
    raw = F.split("text", "\n")
    kept = F.filter(
        F.arrays_zip(raw.alias("raw"), _masked_lines(F.col("text")).alias("masked")),
        lambda x: ~F.array_contains("drop", _line_key(x["masked"])),
    )
    return (
        docs.join(hits.hint("merge"), F.col("doc_id").eqNullSafe(F.col("hit")), "left")
        .withColumn("kept", F.when(F.col("drop").isNull(), raw).otherwise(F.transform(kept, lambda x: x["raw"])))
        .select("doc_id", F.array_join("kept", "\n").alias("text"), F.coalesce(F.size(raw), F.lit(0)).alias("n_lines"),
                F.coalesce(F.size(raw) - F.size("kept"), F.lit(0)).alias("n_dropped"), *["carried"] * bool(carry))
    )


def _templates(lines: DataFrame, min_docs: int) -> DataFrame:
    """The template of every distinct line, for templates with at least ``min_docs`` lines."""
    # Stored, so that few busy leaves are sent to the lines instead of shuffling every line to its leaf.
    busy = stored(lines.groupBy("leaf").agg(F.count("*").alias("leaf_lines")).filter(F.col("leaf_lines") >= min_docs))
    known = materialize(
        lines.join(busy.select("leaf"), "leaf").groupBy("leaf", "line_key")
        .agg(F.count("*").alias("n"), F.any_value("line").alias("line"))
        .withColumn("tokens", _tokens(F.col("line"))).drop("line")
    )
    placed = materialize(_with_template(known.join(_support(known, min_docs), ["leaf", "line_key"], "left"), min_docs))
    wide = placed.groupBy("leaf", "template").agg(F.sum("n").alias("lines")).filter(F.col("lines") >= min_docs)
    return stored(placed.drop("n").join(wide.drop("lines"), ["leaf", "template"]))


def _support(known: DataFrame, min_docs: int) -> DataFrame:
    """How many lines of its leaf share each pair of neighbouring tokens of a line at the same place."""
    pair = lambda p: F.xxhash64("leaf", p, F.get("tokens", p), F.get("tokens", p + 1))
    places = F.sequence(F.lit(DEPTH - 1), F.size("tokens") - 2)
    # Shorter lines have no room for a variable field beside two constants.
    pairs = known.filter(F.size("tokens") > DEPTH + BEYOND).select(
        "leaf", "line_key", "n", F.inline(F.transform(places, lambda p: F.struct(p.alias("place"), pair(p).alias("pair"))))
    )
    votes = stored(pairs.groupBy("pair").agg(F.sum("n").alias("votes")).filter(F.col("votes") >= min_docs))
    found = pairs.join(votes, "pair", "left").select("leaf", "line_key", "place", F.coalesce("votes", F.lit(0)).alias("votes"))
    return found.groupBy("leaf", "line_key").agg(F.array_sort(F.collect_list(F.struct("place", "votes")))["votes"].alias("votes"))


def _with_template(lines: DataFrame, min_docs: int) -> DataFrame:
    """Name each line's template by its constants and their places; a line with too few is its own template.

    A token is as common as the more common of its two pairs. It is a constant if it is at least half as common as the
    line's tokens are in the middle, so what counts as rare goes by the template and not by the size of the leaf.
    """
    pair = lambda p: F.coalesce(F.get("votes", p), F.lit(0))
    beyond = F.transform(
        F.slice("tokens", DEPTH + 1, F.greatest(F.size("tokens") - DEPTH, F.lit(0))),
        lambda token, p: F.struct(F.greatest(pair(p), pair(p + 1)).alias("votes"), p.alias("place"), token.alias("token")),
    )
    # One step each, so that no step is worked out again for every token of a long line.
    lines = lines.withColumn("beyond", F.when(F.col("votes").isNotNull(), beyond))
    lines = lines.withColumn("common", F.sort_array("beyond.votes", asc=False))
    lines = lines.withColumn("middle", F.get("common", F.floor((F.size("common") - 1) / 2).cast("int")))
    constant = lambda t: (t["votes"] >= min_docs) & (2 * t["votes"] >= F.col("middle"))
    lines = lines.withColumn("constants", F.filter("beyond", constant))
    enough = (F.size("constants") >= BEYOND) & (3 * (DEPTH + F.size("constants")) >= 2 * F.size("tokens"))
    template = F.when(enough, F.xxhash64("constants.place", "constants.token")).otherwise(F.col("line_key"))
    return lines.select("leaf", "line_key", "n", template.alias("template"))
