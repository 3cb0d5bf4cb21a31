"""Which product brands a post's caption mentions (substring, any case).

Every caption is joined to the brands that start with one of its short character
runs, and the whole brand is then looked for in the caption.  Only a number stands for
the caption in that join.  The brand list is never collected, so one plan serves any
number of brands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a brand that candidates share; shorter brands are matched whole.
HEAD = 3


def _runs(text: Column) -> Column:
    """The distinct runs of up to ``HEAD`` characters of ``text``, the empty one included."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    runs = F.transform(starts, lambda i: F.array(*(F.substring(text, i, n) for n in range(HEAD + 1))))
    return F.array_distinct(F.flatten(runs))


def brand_mentions(posts: DataFrame, brands: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``brand, posts``: posts whose caption contains each brand; unmentioned brands get 0.

    Text and brands are lower-cased, and a post counts at most once per brand.  The empty
    brand is in every caption.  With columns ``by`` of the posts, which follow ``brand``,
    only the groups with a mention have a row, and one row with nulls is left to a brand
    without any.
    """
    brands = brands.select("brand").where(F.col("brand").isNotNull()).distinct()
    keyed = brands.select("brand", F.lower("brand").alias("needle"))
    keyed = keyed.withColumn("head", F.substring("needle", 1, HEAD))
    captions = posts.select(F.lower("caption").alias("caption"), *by).where("caption is not null")
    captions = captions.groupBy("caption", *by).agg(F.count(F.lit(1)).alias("n"))  # reposts are searched once
    captions = captions.withColumn("id", F.xxhash64("caption"))
    # Captions that share an id share candidates too; each is then searched itself.
    near = captions.select("id", F.explode(_runs(F.col("caption"))).alias("head")).join(keyed, "head")
    near = near.select("id", "brand", "needle").distinct()
    found = captions.join(near, "id").where(F.contains("caption", "needle"))
    counts = found.groupBy("brand", *by).agg(F.sum("n").alias("posts"))
    return brands.join(counts, "brand", "left").select(
        "brand", *by, F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )


def posts_before_sales(mentions: DataFrame, sales: DataFrame, brands: DataFrame, first_week: dt.date, weeks: int = 52,
                       most_lag: int = 4) -> DataFrame:
    """Do posts about a brand run ahead of its sales?  One row per brand and lag in weeks.

    ``mentions`` has ``brand, week, posts`` and ``sales`` has ``brand, week, units``, with
    weeks given by their Mondays; missing weeks count as 0.  Each of the ``weeks`` from
    ``first_week`` is paired with the units sold ``lag_weeks`` later.  ``correlation`` is
    Pearson's, null where either side never changes.
    """
    lagged = brands.select("brand", F.explode(F.sequence(F.lit(0), F.lit(most_lag))).alias("lag_weeks"))
    pairs = lagged.select("*", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("nth")).select(
        "brand", "lag_weeks",
        F.date_add(F.lit(first_week), F.col("nth") * 7).alias("week"),
        F.date_add(F.lit(first_week), (F.col("nth") + F.col("lag_weeks")) * 7).alias("later"),
    )
    later = sales.select("brand", F.col("week").alias("later"), "units")
    filled = pairs.join(mentions, ["brand", "week"], "left").join(later, ["brand", "later"], "left").fillna(0, ["posts", "units"])
    constant = (F.min("posts") == F.max("posts")) | (F.min("units") == F.max("units"))
    # The built-in ``corr`` fails on a constant side.
    correlation = F.try_divide(F.covar_pop("posts", "units"), F.stddev_pop("posts") * F.stddev_pop("units"))
    return filled.groupBy("brand", "lag_weeks").agg(
        F.sum("posts").alias("posts"), F.sum("units").alias("units"),
        F.when(~constant, F.round(correlation, 6)).alias("correlation"),
    )
