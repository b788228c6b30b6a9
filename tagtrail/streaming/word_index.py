"""A stored index from each word to the events that contain it.

A newly seen tag finds its events in the entries of its own words, so the
catalog isn't cut into words again.  The index follows the event catalog: a
batch of changed events writes only the entries that differ between the old and
the new version of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tagtrail.functions.text import words
from tagtrail.operators.matching import match_words, tag_words
from tagtrail.session import materialize
from tagtrail.streaming.common import current_rows, read_batches, write_batch

ENTRIES = StructType([
    StructField("word", StringType()),
    StructField("event_id", StringType()),
    StructField("occurrences", LongType()),
    StructField("deleted", BooleanType()),
])
KEYS = ["word", "event_id"]
#: Up to so many words are looked up by name in the stored files; more are joined with all entries.
NAMED_WORDS = 1000


def event_entries(events: DataFrame) -> DataFrame:
    """word, event_id, occurrences: how often each word occurs in an event's name and description."""
    text = F.concat_ws(" ", "name", "description")
    return (events.select("event_id", F.explode(words(text)).alias("word"))
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("occurrences")))


class WordIndex:
    """The entries of all current events, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def update(self, batch_id: int, before: DataFrame, after: DataFrame) -> None:
        """Take over the events of a batch, given as they were and as they are.

        Events that did not change write nothing.  A batch that is repeated
        after a stop replaces what it wrote.
        """
        old, new = event_entries(before).alias("o"), event_entries(after).alias("n")
        changes = old.join(new, KEYS, "full").where("o.occurrences IS DISTINCT FROM n.occurrences").select(
            *KEYS, F.col("n.occurrences").alias("occurrences"), F.col("n.occurrences").isNull().alias("deleted"))
        write_batch(changes, self.folder, batch_id, KEYS, "deleted", sort_by="word")

    def entries(self, wanted: list[str] | None = None) -> DataFrame:
        """word, event_id, occurrences of all words, or of the ``wanted`` ones alone."""
        stored = read_batches(self.spark, self.folder, ENTRIES)
        if wanted is not None:
            stored = stored.where(F.col("word").isin(wanted))
        return current_rows(stored, KEYS, "deleted")

    def match(self, tags: DataFrame) -> DataFrame:
        """tag, event_id for every tag whose words all occur in the event."""
        asked = materialize(tag_words(tags))
        named = [r.word for r in asked.select("word").distinct().limit(NAMED_WORDS + 1).collect()]
        return match_words(asked, self.entries(named if len(named) <= NAMED_WORDS else None))
