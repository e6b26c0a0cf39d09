"""Words that suddenly become frequent in a text stream, minute by minute.

Lines must be read in order of arrival. A line may be delivered again at any time; only
its first delivery counts. Which lines are known is kept in the query's own state, and
the counts of each micro-batch in a folder named after it, which replaces what a failed
attempt of the same micro-batch left. A minute is judged once a later one has begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestrel.functions.literal_rows import literal_rows
from nestrel.functions.tokens import split_words

#: A word rises if it occurs this often in a minute,
LEAST_COUNT = 10
#: and its share of all words is more than this many times its share
TIMES = 3
#: in so many minutes before.
MINUTES_BEFORE = 10


def first_deliveries(lines: DataFrame) -> DataFrame:
    """``line_id, arrived_at, value`` of each line of a stream when it is first delivered; run it in update mode.

    Of several deliveries within one micro-batch the earliest counts, and the smaller text of equally early ones.
    """
    # The time of a micro-batch is the same in all its rows, also when it is run again.
    stamped = lines.select("line_id", F.struct("arrived_at", "value").alias("delivery"), F.current_timestamp().alias("batch_time"))
    known = stamped.groupBy("line_id").agg(
        F.min("delivery").alias("first"), F.min("batch_time").alias("met"), F.max("batch_time").alias("latest")
    )
    return known.where(F.col("met") == F.col("latest")).select("line_id", "first.*")


def minute_word_counts(lines: DataFrame) -> DataFrame:
    """``minute, word, count`` with minutes since 1970; a minute with lines but no word keeps a row without one."""
    words = F.filter(split_words(F.col("value")), lambda word: word != "")
    minute = F.floor(F.unix_micros("arrived_at") / 60_000_000).cast("long")
    return lines.select(minute.alias("minute"), F.explode_outer(words).alias("word")).groupBy("minute", "word").agg(F.count("word").alias("count"))


def rising_words(counts: DataFrame, first: int, end: int) -> DataFrame:
    """``minute, word, count, before``: the words that rise in the minutes from ``first`` to before ``end``."""
    near = counts.where(F.col("minute").between(first - MINUTES_BEFORE, end - 1) & F.col("word").isNotNull())
    words = near.groupBy("minute", "word").agg(F.sum("count").alias("count"))
    # The sums over all words stand below those of the words, without a word. A word has at most one row a minute.
    everything = words.groupBy("minute").agg(F.sum("count").alias("count")).withColumn("word", F.lit(None).cast("string"))
    earlier = Window.partitionBy("word").orderBy("minute").rangeBetween(-MINUTES_BEFORE, -1)
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    found = words.unionByName(everything).select("minute", "word", "count", before).where(F.col("minute") >= first)
    totals = found.where(F.col("word").isNull()).select("minute", F.col("count").alias("all"), F.col("before").alias("all_before"))
    # Shares are compared as products of whole numbers, so that exactly three times as much is not more.
    product = lambda one, other: F.col(one).cast("decimal(18,0)") * F.col(other).cast("decimal(18,0)")
    rises = (F.col("before") == 0) | (product("count", "all_before") > product("before", "all") * TIMES)
    return (
        found.where(F.col("word").isNotNull() & (F.col("count") >= LEAST_COUNT))
        .join(totals, "minute")
        .where(rises)
        .select(F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "word", "count", "before")
    )


class RisingWordsWriter:
    """``foreachBatch`` handler for :func:`first_deliveries`: counts words, and reports the minutes that are over."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = f"{self.out_dir}/counts/batch_id={batch_id}"
        minute_word_counts(batch).write.mode("overwrite").parquet(counts)
        first, latest = spark.read.parquet(counts).agg(F.min("minute"), F.max("minute")).first()
        begun, reached = None, None
        if batch_id:
            begun, reached = spark.read.parquet(f"{self.out_dir}/progress/batch_id={batch_id - 1}").first()
        if begun is None:
            begun, reached = first, first
        if begun is not None:
            latest = max(reached, reached if latest is None else latest)
            found = rising_words(spark.read.parquet(f"{self.out_dir}/counts"), max(reached, begun + MINUTES_BEFORE), latest)
            found.write.mode("overwrite").parquet(f"{self.out_dir}/rising/batch_id={batch_id}")
        progress = literal_rows(spark, "begun bigint, reached bigint", [(begun, latest)])
        progress.write.mode("overwrite").parquet(f"{self.out_dir}/progress/batch_id={batch_id}")


def read_rising_words(spark: SparkSession, out_dir: str, ended: bool = False) -> DataFrame:
    """``minute, word, count, before`` of all minutes that are over; with ``ended`` the stream's last minute is, too."""
    found = spark.read.parquet(f"{out_dir}/rising").drop("batch_id")
    if not ended:
        return found
    begun, reached = spark.read.parquet(f"{out_dir}/progress").agg(F.min("begun"), F.max("reached")).first()
    last = rising_words(spark.read.parquet(f"{out_dir}/counts"), max(reached, begun + MINUTES_BEFORE), reached + 1)
    return found.unionByName(last)
