"""In which order visitors use the page before they download or leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift import spec

SEPARATOR = " > "


def paths_to_download(steps: DataFrame, valid: DataFrame) -> DataFrame:
    """Per variant and path: valid users who took exactly this path, and how many of them downloaded.

    A path holds a user's actions before their first install click, repeats in a
    row counted once. ``steps`` are all rows with the action that follows, which
    tells where a run of the same action ends: only those rows are gathered per
    user, so a visitor who scrolls a thousand times adds one.
    """
    users = valid.select("user_id", F.col("variant").alias("_variant"), "n_conversion")
    known = steps.filter(F.col("action") != spec.OTHER_ACTION)
    rows = known.join(users, "user_id").filter(
        # Unknown actions are left out of paths, so what follows them decides only in the second step.
        F.col("next_action").isNull() | (F.col("next_action") != F.col("action"))
    )
    moment = F.struct(*spec.ORDER_COLUMNS)
    first = F.min(F.when(F.col("action") == spec.CONVERSION, moment)).over(Window.partitionBy("user_id"))
    before = F.when(F.col("_first").isNull() | (moment < F.col("_first")), moment)
    gathered = rows.select("*", first.alias("_first")).groupBy("user_id", "_variant", "n_conversion").agg(
        F.array_sort(F.collect_list(before))["action"].alias("_actions")
    )
    changes = F.filter("_actions", lambda a, i: (i == 0) | (a != F.get("_actions", i - 1)))
    return gathered.groupBy(F.col("_variant").alias("variant"), F.array_join(changes, SEPARATOR).alias("path")).agg(
        F.count(F.lit(1)).alias("n_users"), F.count_if(F.col("n_conversion") > 0).alias("n_converted")
    ).select("*", (F.col("n_converted") / F.col("n_users")).alias("conversion_rate"))


# Reference SQL (DuckDB dialect) over ``clean`` and ``valid``.
PATHS_TO_DOWNLOAD_SQL = r"""
WITH r AS (SELECT c.user_id, v.variant, v.n_conversion, c.action,
             row_number() OVER (PARTITION BY c.user_id ORDER BY c.event_time, c.seq, c.action, c.variant) AS k
           FROM clean c JOIN valid v USING (user_id) WHERE c.action <> 'other'),
f AS (SELECT *, min(CASE WHEN action = 'appRedirect' THEN k END) OVER (PARTITION BY user_id) AS stop,
        lag(action) OVER (PARTITION BY user_id ORDER BY k) AS prev FROM r),
p AS (SELECT user_id, variant, n_conversion,
        coalesce(string_agg(action, ' > ' ORDER BY k) FILTER ((stop IS NULL OR k < stop) AND prev IS DISTINCT FROM action), '') AS path
      FROM f GROUP BY ALL)
SELECT variant, path, CAST(count(*) AS BIGINT) AS n_users, CAST(count_if(n_conversion > 0) AS BIGINT) AS n_converted,
  count_if(n_conversion > 0) / count(*) AS conversion_rate
FROM p GROUP BY ALL
"""
