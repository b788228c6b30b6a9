"""The stored inputs of one analysis and the relations derived from them.

Derived relations are built lazily and shared, so a run that asks for many
reports scans the bid log for the per-key counts once.  The tag set, which
needs a pass over the whole log and is used as a broadcast lookup, is
written to the checkpoint folder once and re-read from there.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators import catalog as cat
from tagtrail.operators import city_day, enrich, matching, summary
from tagtrail.operators import attendees as att
from tagtrail.session import materialize
from tagtrail.sources import dictionaries as dicts
from tagtrail.sources import logs, replies
from tagtrail.operators.ordering import with_rank
from tagtrail.sources.tables import read_table, read_text_lines


class RejectedInputError(ValueError):
    """Raised in strict mode when some input line cannot be parsed."""


class AudienceData:
    """Inputs read from ``data_dir`` (one Parquet table per input) and the
    relations every query derives from them."""

    def __init__(self, spark: SparkSession, data_dir: str, *, reuse: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.reuse = reuse

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.reuse else df

    @classmethod
    def from_text(cls, spark: SparkSession, logs_path: str, tags_path: str, cities_path: str,
                  replies_dir: str | None = None) -> "AudienceData":
        """Inputs from raw text files: bid-log lines, the tag dictionary and
        the city dictionary (each a file, folder or glob), plus optionally a
        folder holding the two stored reply tables.

        Dictionary lines are numbered across all their files in file-name
        order, so the first line of the first file is the header."""
        data = cls(spark, replies_dir or "")
        data.__dict__["bid_log"] = read_text_lines(spark, logs_path)
        for name, path in (("keyword_file", tags_path), ("city_file", cities_path)):
            lines = read_text_lines(spark, path)
            numbered = with_rank(lines, [F.asc("log_file"), F.asc("line_no")], out="_pos")
            data.__dict__[name] = numbered.select(F.col("_pos").alias("line_no"), "value")
        return data

    def share(self, name: str) -> DataFrame:
        """Write the derived relation ``name`` to the checkpoint folder once;
        every later use in this analysis reads the written table."""
        kept = materialize(getattr(self, name))
        self.__dict__[name] = kept
        return kept

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # raw inputs
    @cached_property
    def bid_log(self) -> DataFrame:
        return self.table("bid_log")

    @cached_property
    def keyword_file(self) -> DataFrame:
        return self.table("keyword_file")

    @cached_property
    def city_file(self) -> DataFrame:
        return self.table("city_file")

    @cached_property
    def search_replies(self) -> DataFrame:
        return self.table("search_replies")

    @cached_property
    def attendee_replies(self) -> DataFrame:
        return self.table("attendee_replies")

    # dictionaries
    # The dictionaries are small and cheap to rebuild from their files, so
    # they are not written out; their row counts (for the broadcast check)
    # are taken once per analysis.
    @cached_property
    def tag_dict(self) -> DataFrame:
        return dicts.keyword_dictionary(self.keyword_file)

    @cached_property
    def city_dict(self) -> DataFrame:
        return dicts.city_dictionary(self.city_file)

    # logs
    @cached_property
    def classified_logs(self) -> DataFrame:
        return logs.classify_log_lines(self.bid_log)

    @cached_property
    def parsed(self) -> DataFrame:
        return logs.parsed_logs(self.bid_log)

    @cached_property
    def key_counts(self) -> DataFrame:
        return enrich.log_key_counts(self.parsed)

    @cached_property
    def keys(self) -> DataFrame:
        return enrich.enriched_key_counts(self.key_counts, self.tag_dict, self.city_dict)

    @cached_property
    def tags(self) -> DataFrame:
        return self._keep(city_day.unique_tags(self.keys))

    def enriched(self, strict: bool = False) -> DataFrame:
        if strict:
            self.check_no_rejects()
        return enrich.enriched_logs(self.parsed, self.tag_dict, self.city_dict)

    def check_no_rejects(self) -> None:
        """Raise RejectedInputError when any log or dictionary line is rejected."""
        bad_logs = logs.log_rejects(self.bid_log).limit(1).count()
        bad_dicts = dicts.dictionary_rejects(self.keyword_file, self.city_file).limit(1).count()
        if bad_logs or bad_dicts:
            raise RejectedInputError("input lines were rejected; see log_rejects and dictionary_rejects")

    # events
    @cached_property
    def decoded_search(self) -> DataFrame:
        return replies.decode_search_replies(self.search_replies)

    @cached_property
    def decoded_attendees(self) -> DataFrame:
        return replies.decode_attendee_replies(self.attendee_replies)

    @cached_property
    def catalog(self) -> DataFrame:
        return cat.event_catalog(self.decoded_search)

    @cached_property
    def events(self) -> DataFrame:
        return cat.normalized_events(self.catalog)

    @cached_property
    def matched(self) -> DataFrame:
        return matching.tag_events(self.tags, self.events)

    @cached_property
    def per_event_words(self) -> DataFrame:
        return summary.event_word_counts(self.catalog)

    @cached_property
    def per_event_words_folded(self) -> DataFrame:
        return summary.event_word_counts(self.catalog, case_sensitive=False)

    @cached_property
    def attended(self) -> DataFrame:
        return att.attendance(self.decoded_attendees)

    @cached_property
    def search_status(self) -> DataFrame:
        return replies.request_status(replies.classify_search_pages(self.search_replies))

    @cached_property
    def attendee_pages(self) -> DataFrame:
        return replies.classify_attendee_pages(self.attendee_replies)

    @cached_property
    def attendee_status(self) -> DataFrame:
        return replies.request_status(self.attendee_pages)

    @cached_property
    def counts(self) -> DataFrame:
        return att.attendee_counts(self.matched, self.attended)

    @cached_property
    def summary(self) -> DataFrame:
        return summary.event_summary(self.matched, self.per_event_words)

    @cached_property
    def service_matched(self) -> DataFrame:
        pairs = matching.service_pairs(self.tags, self.decoded_search)
        return pairs.join(self.events, "event_id").select(*matching.TAG_EVENT_COLUMNS)
