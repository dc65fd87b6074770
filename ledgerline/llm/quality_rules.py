"""Document statistics and host-level quality verdicts, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialize

SPACE = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_counts(texts: DataFrame) -> DataFrame:
    """Add the statistics of column ``text``: words, their characters, symbols, repeated lines and repeated words.

    A word ends at ASCII white space. A repeated line has a word and equals an earlier line. A repeated word lies in
    a run of three words that the text has twice or more. Null counts as empty. For the runs, a hash of the three
    words and their place share one 64-bit number, so one sort per text brings equal runs together; neighbours are
    then compared word by word.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    runs = """case when n_words >= 3 then sort_array(transform(
        sequence(0, cast(n_words as int) - 3),
        i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), place_bits) | i)) end"""
    same = """(shiftright(x, place_bits) = shiftright({y}, place_bits)
        and words[int(x & places)] = words[int({y} & places)]
        and words[int(x & places) + 1] = words[int({y} & places) + 1]
        and words[int(x & places) + 2] = words[int({y} & places) + 2])"""
    repeated = f"""sort_array(transform(filter(runs, (x, i) ->
        (i > 0 and {same.format(y="runs[i - 1]")}) or (i < n_words - 3 and {same.format(y="runs[i + 1]")})
        ), x -> x & places))"""
    covered = """coalesce(aggregate(repeated, named_struct('n', 0L, 'last', -3L),
        (s, at) -> named_struct('n', s.n + least(3L, at - s.last), 'last', at), s -> s.n), 0L)"""
    return (
        texts.withColumn("words", F.when(bare != "", F.split(bare, SPACE + "+")).otherwise(F.array().cast("array<string>")))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("place_bits", F.length(F.bin("n_words")).cast("int"))
        .withColumn("places", F.expr("shiftleft(1L, place_bits) - 1"))
        .withColumn("runs", F.expr(runs))
        .withColumn("repeated", F.expr(repeated))
        .withColumn("n_repeat_words", F.expr(covered))
        .drop("words", "lines", "place_bits", "places", "runs", "repeated")
    )


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def broken_rules() -> Column:
    """Whether a document breaks any rule that counts against its host."""
    symbols = 10 * F.col("n_symbols") > F.col("n_words")
    word_length = (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words"))
    return base_failed() | symbols | word_length | (F.col("n_dup_lines") > 5)


def host_verdicts(scored: DataFrame, worst_rate: float = 0.5) -> DataFrame:
    """Judge hosts by the share of their documents that break a rule, shrunk towards the share of all hosts.

    The beta prior comes from the hosts themselves: its mean is the overall share and its strength follows from how
    much more the hosts differ than chance explains. A host with few documents stays near the mean, so two bad
    pages don't condemn it. Returns ``host``, ``host_rate`` and ``host_kept``; null is a host like any other.
    """
    hosts = scored.groupBy("host").agg(F.count("*").alias("n"), F.count_if("broken").alias("bad"))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("per_doc")
    )
    mean = F.col("mean")
    noise = mean * (1 - mean) * F.col("per_doc")
    excess = F.col("spread") - noise
    strength = F.when(excess > 0, F.greatest(mean * (1 - mean) / excess - 1, F.lit(0.0)))
    prior = prior.select(F.struct(mean.alias("mean"), strength.alias("strength")).alias("prior")).scalar()
    shrunk = F.coalesce(
        (F.col("bad") + F.col("prior.mean") * F.col("prior.strength")) / (F.col("n") + F.col("prior.strength")), "prior.mean"
    )
    return hosts.withColumn("prior", prior).select(
        "host", shrunk.alias("host_rate"), (shrunk <= worst_rate).alias("host_kept")
    )


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", worst_rate: float = 0.5
) -> DataFrame:
    """Statistics and verdict of every document: it stays if it passes the base rules and its host is acceptable.

    Returns one row per input row with ``doc_id``, ``host``, the statistics of ``with_counts``, ``base_failed``,
    ``host_rate`` and ``kept``. Null texts count as empty and fail; repeated rows count each time; an empty table
    gives no rows. Further columns of ``docs`` are not looked at.
    """
    scored = (
        with_counts(docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")))
        .withColumn("base_failed", base_failed()).withColumn("broken", broken_rules()).drop("text")
    )
    scored = materialize(scored)
    verdicts = host_verdicts(scored, worst_rate).withColumnRenamed("host", "judged")
    return scored.join(verdicts, F.col("host").eqNullSafe(F.col("judged"))).select(
        "doc_id", "host", *COUNTS, "base_failed", "host_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept")
    )
