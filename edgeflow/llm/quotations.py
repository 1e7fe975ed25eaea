"""Reply-ordered conversations from messages that quote one another.

Quoted lines start with one ``>`` per level.  Runs of lines at one level are
passages.  A passage is normalised (marks and line breaks removed, lower case)
and its hash is joined to the hashes of what messages say themselves, both
whole and line by line.  The message that accounts for most of what is quoted
at the first level is the parent; where no message is known for that level, the next
nested one decides.  A conversation that quotes an earlier one continues it, so linked
conversations form one thread.  It is sorted by conversation and turn, as a
message only answers earlier ones, so everything comes after what it answers.

For each passage only its first source, and its latest earlier source in the same
conversation, are joined, so a sentence that millions of messages share gives
one row.  All of it is column expressions and joins.

Null texts stay null and quote nothing.  A message without an id keeps its
place by null ordering and is not linked.  Repeated rows stay, each with the
same parent.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeflow.llm.storage import stored

#: Passages shorter than this ("yes", "thanks") name a source in their own conversation only.
MIN_CHARS = 12
_MARKS = r"(?m)^[ \t]*(?:>[ \t]*)+"
_QUOTED = r"(?m)^[ \t]*>.*(?:\n|\z)"
_ATTRIBUTION = r"(?m)^[^\n>]*\bwrote:[ \t]*\n+(?=[ \t]*>)"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _MARKS, "")), r"\s+", " "))


def own_text(text: Column) -> Column:
    """What the message says itself: the text without quoted lines and their attribution."""
    return F.rtrim(F.regexp_replace(F.regexp_replace(text, _ATTRIBUTION, ""), _QUOTED, ""), F.lit(" \n\t\r"))


def quoted_passages(text: Column) -> Column:
    """Quoted passages as an array of ``(level, passage)``, nested levels apart."""
    marks = F.transform(F.regexp_extract_all(text, F.lit(r"(?m)^[ \t]*>[> \t]*"), F.lit(0)), lambda m: F.length(F.regexp_replace(m, "[^>]", "")))
    levels = F.array_sort(F.array_distinct(marks))
    return F.flatten(F.transform(levels, lambda level: F.transform(
        F.regexp_extract_all(text, F.concat(F.lit(r"(?m)(?:^(?:[ \t]*>){"), level.cast("string"), F.lit(r"}(?![ \t]*>).*(?:\n|\z))+")), F.lit(0)),
        lambda passage: F.struct(level.alias("level"), passage.alias("passage")),
    )))


def _pieces(passage: Column) -> Column:
    """Hashes and lengths of a passage and of its lines."""
    normal = F.array_distinct(F.concat(F.array(_normal(passage)), F.transform(F.split(passage, "\n"), _normal)))
    return F.transform(F.filter(normal, lambda p: p != ""), lambda p: F.struct(F.xxhash64(p).alias("hash"), F.length(p).alias("chars")))


def quoted_sources(messages: DataFrame) -> DataFrame:
    """The message that each quoting message answers: ``conv_id, turn, parent_conv, parent_turn``."""
    quoting = messages.where(F.col("text").rlike(r"(?m)^[ \t]*>"))
    quotes = quoting.select("conv_id", "turn", F.explode(quoted_passages(F.col("text"))).alias("q"))
    quotes = quotes.select("conv_id", "turn", "q.level", F.explode(_pieces(F.col("q.passage"))).alias("p"))
    quotes = stored(quotes.select("conv_id", "turn", "level", "p.*").distinct(), "quotes")
    wanted = quotes.select("hash").distinct()
    said = messages.select("conv_id", "turn", F.explode(_pieces(own_text(F.col("text")))).alias("p")).select("conv_id", "turn", "p.hash")
    said = said.where("conv_id is not null and turn is not null").join(wanted, "hash", "left_semi")
    said = stored(said.distinct(), "said")
    first = said.groupBy("hash").agg(F.min(F.struct("conv_id", "turn")).alias("first"))
    # rows without ``chars`` are sayings; a running maximum finds the latest one before each quote without forming pairs
    before = Window.partitionBy("hash", "conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    near = F.max(F.when(F.col("chars").isNull(), F.col("turn"))).over(before)
    sources = quotes.unionByName(said, allowMissingColumns=True).withColumn("near", near).where("chars is not null").join(first, "hash", "left")
    earlier = F.when((F.col("first.conv_id") < F.col("conv_id")) & (F.col("chars") >= MIN_CHARS), F.col("first"))
    source = F.when(F.col("near").isNotNull(), F.struct("conv_id", F.col("near").alias("turn"))).otherwise(earlier)
    votes = sources.withColumn("source", source).where("source is not null").groupBy("conv_id", "turn", "level", "source").agg(F.sum("chars").alias("chars"))
    best = votes.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "chars", "source")).alias("best"))
    return best.select("conv_id", "turn", F.col("best.source.conv_id").alias("parent_conv"), F.col("best.source.turn").alias("parent_turn"))


def _threads(sources: DataFrame) -> DataFrame:
    """First conversation of each continued one and the steps between, by doubling pointers."""
    joins = sources.where("parent_conv != conv_id").groupBy("conv_id").agg(F.min_by("parent_conv", "turn").alias("root"))
    joins = stored(joins.withColumn("depth", F.lit(1)), "threads")
    while True:
        up = joins.toDF("root", "next", "more")
        joined = joins.join(up, "root", "left")
        if joined.where("next is not null").isEmpty():
            return joins
        joins = stored(joined.select("conv_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "threads")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Messages without quotes, sorted by thread so that replies follow what they answer.

    ``thread_id`` is the thread's first conversation, ``depth`` counts the
    conversations between; within one conversation the turns give the order.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    sources = stored(quoted_sources(messages), "quoted-sources")
    threads = _threads(sources)
    out = messages.withColumn("text", own_text(F.col("text"))).join(sources, ["conv_id", "turn"], "left").join(threads, "conv_id", "left")
    out = out.select(
        F.coalesce("root", "conv_id").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "conv_id", "turn", "role", "text", "parent_conv", "parent_turn",
    )
    order = ["thread_id", "conv_id", "turn"]
    return out.repartitionByRange(*order).sortWithinPartitions(*order)


def conversations_in_reply_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of ``conversations`` in reply order, without its quotes."""
    return reply_ordered(spark.read.parquet(f"{folder}/conversations.parquet"))
