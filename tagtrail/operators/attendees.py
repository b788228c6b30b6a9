"""Attendance: who attends which matched event, and who attends most.

A person is the pair (user_id, user_name).  Counting people per matched
(tag, event) pair does not expand every event's attendee list once per tag:
each event first gets its number of matching tags, and that weight is
summed per person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.operators.ordering import top_n, with_rank
from tagtrail.operators.sketches import merge_sketches, sketch_items, sketched_counts
from tagtrail.sources.replies import request_status

PERSON = ["user_id", "user_name"]
TOP_N = 20


def person_order(count_col: str = "count") -> list[Column]:
    """Ranking order of people: count descending, then id, then name with
    null names last."""
    return [F.desc(count_col), F.asc("user_id"), F.asc_nulls_last("user_name")]


def attendance(decoded: DataFrame) -> DataFrame:
    """event_id, user_id, user_name: distinct attendance triples."""
    return decoded.select("event_id", *PERSON).distinct()


def attendance_latest(decoded: DataFrame, pages: DataFrame) -> DataFrame:
    """Attendance from each event's latest complete attendee request only.

    ``pages`` are the classified attendee pages.  The time of a request is
    its earliest fetch; ties go to the greatest request_id.
    """
    status = request_status(pages).where(F.col("complete"))
    latest = status.groupBy(F.col("request_key").alias("event_id")).agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    return (
        decoded.join(latest, ["event_id", "request_id"], "left_semi")
        .select("event_id", *PERSON)
        .distinct()
    )


def tag_attendance(matched: DataFrame, attended: DataFrame) -> DataFrame:
    """tag, event_id, user_id, user_name for every matched pair's attendees."""
    return matched.select("tag", "event_id").join(attended, "event_id").select(
        "tag", "event_id", *PERSON)


def _person_list_order() -> Column:
    return F.struct("user_id", F.col("user_name").isNull().alias("_nul"), "user_name")


def attendees_by_event(matched: DataFrame, attended: DataFrame) -> DataFrame:
    """tag, event_id, attendees: each matched pair with its event's attendee
    structs sorted by id then name (null names last); empty when none.

    Lists are built once per event and then attached to each pair."""
    lists = attended.groupBy("event_id").agg(
        F.transform(
            F.array_sort(F.collect_list(_person_list_order())),
            lambda x: F.struct(x["user_id"].alias("user_id"), x["user_name"].alias("user_name")),
        ).alias("attendees"))
    empty = F.array().cast(lists.schema["attendees"].dataType)
    return matched.select("tag", "event_id").join(lists, "event_id", "left").select(
        "tag", "event_id", F.coalesce("attendees", empty).alias("attendees"))


def flatten_attendees(nested: DataFrame) -> DataFrame:
    """Unnest attendees_by_event back to one row per (tag, event, person)."""
    return nested.select("tag", "event_id", F.inline("attendees")).select(
        "tag", "event_id", *PERSON)


def attendee_counts(matched: DataFrame, attended: DataFrame) -> DataFrame:
    """user_id, user_name, count: matched (tag, event) pairs each person
    attends; an event matched by k tags counts k times."""
    weights = matched.groupBy("event_id").agg(F.count(F.lit(1)).alias("_k"))
    return (
        attended.join(weights, "event_id")
        .groupBy(*PERSON)
        .agg(F.sum("_k").alias("count"))
    )


def distinct_event_counts(matched: DataFrame, attended: DataFrame) -> DataFrame:
    """user_id, user_name, count: distinct matched events each person attends."""
    events = matched.select("event_id").distinct()
    return (
        attended.join(events, "event_id", "left_semi")
        .groupBy(*PERSON)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def ranked_attendees(counts: DataFrame) -> DataFrame:
    """rank, user_id, user_name, count for all people in ranking order."""
    return with_rank(counts, person_order()).select("rank", *PERSON, "count")


def frequent_attendees(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first n rows of the ranking, with rank."""
    return top_n(counts, person_order(), n).select("rank", *PERSON, "count")


def attendee_report(top: DataFrame) -> DataFrame:
    """count, id, name: the ranking as a typed table with alphabetical
    column order, in rank order."""
    return top.orderBy("rank").select(
        "count", F.col("user_id").alias("id"), F.col("user_name").alias("name"))


def attendance_gap(catalog: DataFrame, attended: DataFrame, attendee_replies: DataFrame) -> DataFrame:
    """event_id, reported, listed, requested, gap per catalog event."""
    listed = attended.groupBy("event_id").agg(F.count_distinct("user_id").alias("listed"))
    requested = attendee_replies.select("event_id").distinct().withColumn("requested", F.lit(True))
    return (
        catalog.select("event_id", F.col("attending_count").alias("reported"))
        .join(listed, "event_id", "left")
        .join(requested, "event_id", "left")
        .select(
            "event_id", "reported",
            F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
            F.coalesce("requested", F.lit(False)).alias("requested"),
            (F.coalesce("listed", F.lit(0)) - F.col("reported")).cast("bigint").alias("gap"),
        )
    )


def namesakes(attended: DataFrame) -> DataFrame:
    """user_name, ids, events for names carried by two or more ids."""
    return (
        attended.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count_distinct("user_id").alias("ids"), F.count_distinct("event_id").alias("events"))
        .where(F.col("ids") >= 2)
    )


def renamed_users(attended: DataFrame) -> DataFrame:
    """user_id, names, events for ids seen with two or more names."""
    return (
        attended.groupBy("user_id")
        .agg(F.array_sort(F.collect_set("user_name")).alias("names"),
             F.count_distinct("event_id").alias("events"))
        .where(F.size("names") >= 2)
    )


def distinct_attendees_by_tag(matched: DataFrame, attended: DataFrame) -> DataFrame:
    """tag, people, events over each tag's attendance rows."""
    return (
        tag_attendance(matched, attended)
        .groupBy("tag")
        .agg(F.count_distinct(F.struct(*PERSON)).alias("people"),
             F.count_distinct("event_id").alias("events"))
    )


def approx_distinct_attendees_by_tag(matched: DataFrame, attended: DataFrame,
                                     lg_config_k: int = 16) -> DataFrame:
    """tag, people_estimate: HyperLogLog sketch estimate of distinct people.

    A person is encoded as the JSON text of (user_id, user_name), so a null
    name and an empty name stay different people.  Small tags are counted
    exactly by the sketch's coupon lists; see
    city_day.approx_distinct_tags_by_city_day for the error."""
    person = F.to_json(F.struct(*PERSON))
    return (
        tag_attendance(matched, attended)
        .groupBy("tag")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(person, lg_config_k)).cast("bigint")
             .alias("people_estimate"))
    )


def attendee_sketches(matched: DataFrame, attended: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable sketches of how often people attend matched events, one per
    group of ``by`` (columns of ``matched``, such as the event's day)."""
    rows = matched.select("event_id", *by).join(attended, "event_id")
    return sketch_items(rows, F.to_json(F.struct(*PERSON)), by)


def approx_frequent_attendees(sketches: DataFrame, n: int = TOP_N) -> DataFrame:
    """rank, user_id, user_name, count_estimate for the top n people of all
    ``sketches`` (see attendee_sketches) together."""
    counts = sketched_counts(merge_sketches(sketches))
    people = counts.select(F.from_json("item", "user_id string, user_name string").alias("_p"), "count_estimate").select(
        "_p.*", "count_estimate")
    return top_n(people, person_order("count_estimate"), n).select("rank", *PERSON, "count_estimate")


def listed_attendance_by_tag_city_day(matched: DataFrame, attended: DataFrame,
                                      totals: DataFrame) -> DataFrame:
    """tag, city, day, reported, listed, events_listed per matched group."""
    rows = matched.select("tag", "event_id", "city", "day").join(attended, "event_id")
    listed = rows.groupBy("tag", "city", "day").agg(
        F.count_distinct(F.struct(*PERSON)).alias("listed"),
        F.count_distinct("event_id").alias("events_listed"))
    zero = F.lit(0).cast("bigint")
    return totals.join(listed, ["tag", "city", "day"], "left").select(
        "tag", "city", "day", F.col("total_attending").alias("reported"),
        F.coalesce("listed", zero).alias("listed"),
        F.coalesce("events_listed", zero).alias("events_listed"))


def pending_lookups(tags: DataFrame, matched: DataFrame, search_status: DataFrame,
                    attendee_status: DataFrame) -> DataFrame:
    """kind, lookup_key: searches and attendee lists still to fetch.

    ``search_status`` and ``attendee_status`` are request_status frames."""
    done_search = search_status.where(F.col("complete")).select(F.col("request_key").alias("tag"))
    done_att = attendee_status.where(F.col("complete")).select(F.col("request_key").alias("event_id"))
    search = tags.join(done_search, "tag", "left_anti").select(
        F.lit("search").alias("kind"), F.col("tag").alias("lookup_key"))
    att = (
        matched.select("event_id").distinct()
        .join(done_att, "event_id", "left_anti")
        .select(F.lit("attendees").alias("kind"), F.col("event_id").alias("lookup_key"))
    )
    return search.unionByName(att)
