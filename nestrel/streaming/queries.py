"""Stream jobs over a captured text feed, each taking ``(spark, folder)``.

``folder`` holds ``feed_lines.parquet`` (``line_id, source, arrived_at,
value``), replayed as a file stream: the whole capture is read as it stands,
and lines are grouped into one-second batches by their arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestrel.sources.tables import read_table, table_path
from nestrel.workspace import new_run_folder


_TOKENS = (
    "CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

#: Tokens of every feed line: split at single spaces, trailing empty tokens dropped.
FEED_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT line_id, {_TOKENS} AS toks FROM feed_lines)
"""

#: Word counts per arrival second.
FEED_WORD_COUNTS_SQL = f"""
SELECT batch_start, word, count(*) AS count
FROM (SELECT date_trunc('second', arrived_at AT TIME ZONE 'UTC') AS batch_start,
             unnest({_TOKENS}) AS word
      FROM feed_lines)
GROUP BY batch_start, word
"""

#: The ten most frequent words of each second, ties by word.
FEED_TOP_WORDS_SQL = f"""
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, count
FROM (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word ASC) AS rank
      FROM ({FEED_WORD_COUNTS_SQL}))
WHERE rank <= 10
"""
