"""Splitting '#'-delimited strings with a table function, joined laterally.

The split follows Java's ``String.split``: trailing empty words are dropped,
inner and leading ones kept, ``''`` gives one empty word and a string of only
'#' gives none.  Lengths count UTF-16 code units.  The DataFrame form uses
``inline``/``inline_outer`` over an array of (word, length) structs; the SQL
form registers a SQL table function, which Spark decorrelates into the same
``Generate`` operator, so neither runs Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import word_rows
from tidemark.sources import read_table

VIEW = "tag_strings"
FUNCTION = "split_tags"
PADDED_FUNCTION = "split_tags_padded"

# Body of the named table functions: Java-style split of ``s`` on '#', one row
# per word with its length in UTF-16 code units.
_SPLIT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS TABLE (word STRING, length INT)
RETURN SELECT w AS word, CAST(octet_length(encode(w, 'UTF-16BE')) DIV 2 AS INT) AS length
FROM (
  SELECT {explode}(
    CASE WHEN s = '' THEN array('')
         WHEN regexp_replace(s, '#+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>)
         ELSE split(regexp_replace(s, '#+\\\\z', ''), '#', -1) END) AS w
)
"""

SPLIT_TAGS_FUNCTION_SQL = _SPLIT_SQL.format(name=FUNCTION, explode="explode")
# As above, but a string without words gives one row of nulls.
PADDED_SPLIT_FUNCTION_SQL = _SPLIT_SQL.format(name=PADDED_FUNCTION, explode="explode_outer")

LATERAL_QUERY_SQL = f"SELECT s, word, length FROM {VIEW}, LATERAL {FUNCTION}(s)"
# A left join without a condition is one on true.  Written out, ``ON TRUE`` makes Spark
# split the distinct strings apart from the view and broadcast all their words to join them.
LEFT_LATERAL_QUERY_SQL = f"SELECT s, word, length FROM {VIEW} LEFT JOIN LATERAL {PADDED_FUNCTION}(s)"


def tag_strings(spark: SparkSession, root: str) -> DataFrame:
    """The '#'-joined strings with their row ids."""
    return read_table(spark, root, "tag_strings")


def split_lateral(df: DataFrame, column: str = "s") -> DataFrame:
    """Each row joined with the words of ``column``; rows without words vanish."""
    return df.select("*", F.inline(word_rows(F.col(column))))


def split_lateral_left(df: DataFrame, column: str = "s", names: tuple[str, str] = ("word", "length")) -> DataFrame:
    """As :func:`split_lateral`, keeping rows without words with nulls; output names are ``names``."""
    out = df.select("*", F.inline_outer(word_rows(F.col(column))))
    return out.withColumnRenamed("word", names[0]).withColumnRenamed("length", names[1])


def register_split(df: DataFrame) -> None:
    """Register ``df`` as the view and the split table functions by name."""
    df.createOrReplaceTempView(VIEW)
    df.sparkSession.sql(SPLIT_TAGS_FUNCTION_SQL)
    df.sparkSession.sql(PADDED_SPLIT_FUNCTION_SQL)


def split_tags_lateral(spark: SparkSession, root: str) -> DataFrame:
    """Every string joined with its (word, length) rows; strings with no words vanish."""
    return split_lateral(tag_strings(spark, root))


def split_tags_lateral_left(spark: SparkSession, root: str, names: tuple[str, str] = ("word", "length")) -> DataFrame:
    """Every string with its words, strings without words kept with null word and length."""
    return split_lateral_left(tag_strings(spark, root), names=names)


def split_tags_sql(spark: SparkSession, root: str) -> DataFrame:
    """The split as SQL text: a view, a named table function and a lateral call."""
    register_split(tag_strings(spark, root))
    return spark.sql(LATERAL_QUERY_SQL)


def split_tags_sql_left(spark: SparkSession, root: str) -> DataFrame:
    """The split as SQL with a left lateral join on true."""
    register_split(tag_strings(spark, root))
    return spark.sql(LEFT_LATERAL_QUERY_SQL)


_WORDS_SQL = """
WITH w AS (
  SELECT row_id, s,
         CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, '#+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(s, '#+$', ''), '#') END AS words
  FROM tag_strings
), e AS (
  SELECT row_id, s, unnest(words) AS word FROM w
), r AS (
  SELECT row_id, s, word,
         CAST(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
  FROM e
)"""

SPLIT_TAGS_LATERAL_SQL = _WORDS_SQL + "\nSELECT row_id, s, word, length FROM r"

SPLIT_TAGS_LATERAL_LEFT_SQL = _WORDS_SQL + """
SELECT row_id, s, word, length FROM r
UNION ALL
SELECT row_id, s, NULL, NULL FROM w WHERE coalesce(len(words), 0) = 0"""

SPLIT_TAGS_SQL_SQL = _WORDS_SQL + "\nSELECT s, word, length FROM r"

SPLIT_TAGS_SQL_LEFT_SQL = _WORDS_SQL + """
SELECT s, word, length FROM r
UNION ALL
SELECT s, NULL, NULL FROM w WHERE coalesce(len(words), 0) = 0"""
