"""DataFrame operators: enrichment, per-city-day tag sets, data-quality
reports, the event catalog, tag-to-event matching, event summaries and
attendee rankings."""
