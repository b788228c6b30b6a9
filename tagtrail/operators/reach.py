"""How many different people the events of a tag draw within some days.

Every tag and day gets a summary of bounded size, however many people it
covers.  Summaries are stored once and then combined for any range of days:
people who come on several days, or who are added twice, count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.text import DEFAULT_DAY
from tagtrail.operators.attendees import PERSON

#: Base-2 logarithm of a summary's registers: at most 8 KB, and a standard error of 1.2 %.
REGISTERS = 13


def _people() -> Column:
    """The number of different people in the summaries of a group.

    A summary that was never combined is estimated in another way than one that
    was.  Combining each with itself gives the same number for the same people,
    however they were added.
    """
    both = F.hll_union_agg("people")
    return F.hll_sketch_estimate(F.hll_union(both, both)).alias("reach_estimate")


def daily_reach(matched: DataFrame, attended: DataFrame) -> DataFrame:
    """tag, day, people: a summary of who attends the tag's events of each dated day.

    A null name is a name of its own.
    """
    days = matched.where(F.col("day") != DEFAULT_DAY).select("tag", "day", "event_id")
    person = F.to_json(F.struct(*PERSON))
    return (days.join(attended, "event_id").groupBy("tag", "day")
            .agg(F.hll_sketch_agg(person, REGISTERS).alias("people")))


def merge_reach(summaries: DataFrame) -> DataFrame:
    """One summary per tag and day out of several, for instance of attendance that arrived apart."""
    return summaries.groupBy("tag", "day").agg(F.hll_union_agg("people").alias("people"))


def reach_within(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """tag, reach_estimate: different people from ``first_day`` to ``last_day``."""
    return (summaries.where(F.col("day").between(first_day, last_day)).groupBy("tag")
            .agg(_people()))


def rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """tag, day, reach_estimate: different people on each stored day or the ``days`` - 1 before it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    counted = (summaries.select("tag", "day", "people", ahead.alias("_ahead"))
               .select("tag", F.date_add(F.to_date("day"), F.col("_ahead")).cast("string").alias("day"), "people",
                       (F.col("_ahead") == 0).alias("_own")))
    # A day on which nobody attends gets no row of its own.
    return (counted.groupBy("tag", "day")
            .agg(_people(), F.max("_own").alias("_own"))
            .where("_own").drop("_own"))
