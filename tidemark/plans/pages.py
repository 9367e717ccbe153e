"""Reports over the addresses of browsed and clicked pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.pages import register_page_parameters
from tidemark.sources import read_table

VIEW = "page_actions"

#: Only pages with the text ``ref=`` can have the parameter, so only they reach the table function.
REFERRALS_QUERY_SQL = f"""
SELECT ref, pos, action, user_id
FROM (SELECT * FROM {VIEW} WHERE contains(page, 'ref=')), LATERAL page_parameters(page, 'ref', 'pos')
WHERE ref IS NOT NULL
"""


def referrals(actions: DataFrame) -> DataFrame:
    """The referral code and position of each of ``actions`` (action, user_id, page) with a code; a table or a stream."""
    spark = actions.sparkSession
    register_page_parameters(spark)
    actions.createOrReplaceTempView(VIEW)
    return spark.sql(REFERRALS_QUERY_SQL)


def referral_report(spark: SparkSession, root: str) -> DataFrame:
    """Browses, clicks and users for each referral code and position on the page."""
    browses, clicks = (
        read_table(spark, root, f"{name}_events", ["user_id", "page"]).withColumn("action", F.lit(name)) for name in ("browse", "click")
    )
    return referrals(browses.unionByName(clicks)).groupBy("ref", "pos").agg(
        F.count_if(F.col("action") == "browse").alias("browses"), F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_distinct("user_id").alias("users"),
    )


REFERRAL_REPORT_SQL = """
WITH a AS (
  SELECT 'browse' AS action, user_id, page FROM browse_events UNION ALL SELECT 'click', user_id, page FROM click_events
), p AS (
  SELECT action, user_id, list_filter(string_split(substr(page, strpos(page, '?') + 1), '&'), lambda x: contains(x, '=')) AS parts
  FROM a WHERE contains(page, '?')
), v AS (
  SELECT action, user_id, list_filter(parts, lambda x: starts_with(x, 'ref='))[1] AS ref, list_filter(parts, lambda x: starts_with(x, 'pos='))[1] AS pos FROM p
)
SELECT substr(ref, 5) AS ref, substr(pos, 5) AS pos, count(*) FILTER (action = 'browse') AS browses,
       count(*) FILTER (action = 'click') AS clicks, count(DISTINCT user_id) AS users
FROM v WHERE ref IS NOT NULL GROUP BY 1, 2
"""
