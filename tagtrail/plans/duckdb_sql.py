"""DuckDB statements stating what the queries return, for checking them.

Each constant is one self-contained statement over the stored inputs
registered as views under their own names (bid_log, keyword_file,
city_file, search_replies, attendee_replies).  They are written the direct
way, without the Spark plans' pre-aggregation or join strategies: the tag
match, for example, compares every tag with every event.  Timestamps are
returned as UTC without a zone.
"""

from __future__ import annotations

# Token split of a line: trailing whitespace removed, split at runs of the
# whitespace class (space, tab, line feed, vertical tab, form feed, return).
_TOKENS = (
    r"string_split_regex(regexp_replace({c}, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')"
)


def _tokens(c: str) -> str:
    return _TOKENS.format(c=c)


def _int(c: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {kind}) END"


_TAG_LIST = (
    "CASE WHEN regexp_replace({c}, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace({c}, ',+$', ''), ',') END"
)

_STOP = "('a', 'and', 'for', 'to', 'the', 'you', 'in')"

_DICTIONARY_CTES = f"""
kw_lines AS (
  SELECT line_no, value, {_tokens('value')} AS tok
  FROM keyword_file
  WHERE value <> (SELECT arg_min(value, line_no) FROM keyword_file)
),
kw_class AS (
  SELECT line_no, value, {_int('tok[1]', 'BIGINT')} AS tags_id,
         {_TAG_LIST.format(c='tok[2]')} AS tags,
         CASE WHEN len(tok) < 2 THEN 'too_few_tokens'
              WHEN {_int('tok[1]', 'BIGINT')} IS NULL THEN 'bad_id' END AS reason
  FROM kw_lines
),
tag_dict AS (
  SELECT tags_id, arg_max(tags, line_no) AS tags
  FROM kw_class WHERE reason IS NULL GROUP BY tags_id
),
ct_lines AS (
  SELECT line_no, value, {_tokens('value')} AS tok
  FROM city_file
  WHERE value <> (SELECT arg_min(value, line_no) FROM city_file)
),
ct_class AS (
  SELECT line_no, value, {_int('tok[1]', 'INTEGER')} AS city_id, tok[2] AS city,
         CASE WHEN len(tok) < 2 THEN 'too_few_tokens'
              WHEN {_int('tok[1]', 'INTEGER')} IS NULL THEN 'bad_id' END AS reason
  FROM ct_lines
),
city_dict AS (
  SELECT city_id, arg_max(city, line_no) AS city
  FROM ct_class WHERE reason IS NULL GROUP BY city_id
)"""

_LOG_CTES = _DICTIONARY_CTES + f""",
log_tok AS (
  SELECT log_file, line_no, value, {_tokens('value')} AS tok FROM bid_log
),
log_class AS (
  SELECT log_file, line_no, value,
         CASE WHEN length(tok[2]) >= 8 THEN substr(tok[2], 1, 8) END AS day,
         {_int('tok[-15]', 'INTEGER')} AS city_id,
         {_int('tok[-2]', 'BIGINT')} AS tags_id,
         len(tok) AS n
  FROM log_tok
),
log_reasons AS (
  SELECT *, CASE WHEN n < 15 THEN 'too_few_tokens'
                 WHEN day IS NULL THEN 'bad_day'
                 WHEN city_id IS NULL THEN 'bad_city_id'
                 WHEN tags_id IS NULL THEN 'bad_tags_id' END AS reason
  FROM log_class
),
parsed AS (
  SELECT log_file, line_no, day, city_id, tags_id FROM log_reasons WHERE reason IS NULL
),
enriched AS (
  SELECT p.log_file, p.line_no, p.day, c.city, coalesce(t.tags, []::VARCHAR[]) AS tags,
         p.city_id, p.tags_id
  FROM parsed p LEFT JOIN tag_dict t USING (tags_id) LEFT JOIN city_dict c USING (city_id)
),
occ AS (
  SELECT log_file, line_no, day, city, unnest(tags) AS tag,
         unnest(range(1, len(tags) + 1)) AS pos
  FROM enriched
),
uniq AS (SELECT DISTINCT tag FROM occ)"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


KEYWORD_DICTIONARY_SQL = _with(_DICTIONARY_CTES, "SELECT tags_id, tags FROM tag_dict")

CITY_DICTIONARY_SQL = _with(_DICTIONARY_CTES, "SELECT city_id, city FROM city_dict")

DICTIONARY_REJECTS_SQL = _with(_DICTIONARY_CTES, """
SELECT 'keyword' AS dictionary, line_no, value, reason FROM kw_class WHERE reason IS NOT NULL
UNION ALL
SELECT 'city', line_no, value, reason FROM ct_class WHERE reason IS NOT NULL
""")

DICTIONARY_CONFLICTS_SQL = _with(_DICTIONARY_CTES, """
SELECT dictionary, id, count(*) AS lines, count(DISTINCT parsed) AS distinct_values,
       max(line_no) AS kept_line_no
FROM (
  SELECT 'keyword' AS dictionary, tags_id AS id, CAST(tags AS VARCHAR) AS parsed, line_no
  FROM kw_class WHERE reason IS NULL
  UNION ALL
  SELECT 'city', CAST(city_id AS BIGINT), city, line_no FROM ct_class WHERE reason IS NULL
) GROUP BY dictionary, id HAVING count(*) >= 2
""")

PARSED_LOGS_SQL = _with(_LOG_CTES, "SELECT log_file, line_no, day, city_id, tags_id FROM parsed")

LOG_REJECTS_SQL = _with(_LOG_CTES, """
SELECT log_file, line_no, value, reason FROM log_reasons WHERE reason IS NOT NULL
""")

ENRICHED_LOGS_SQL = _with(_LOG_CTES, "SELECT log_file, line_no, day, city, tags FROM enriched")

CITY_DAY_TAGS_SQL = _with(_LOG_CTES, """
SELECT city, day, list_sort(list_distinct(flatten(list(tags)))) AS tags
FROM enriched GROUP BY city, day
""")

TAG_OCCURRENCES_SQL = _with(_LOG_CTES, """
SELECT log_file, line_no, CAST(pos AS INTEGER) AS pos, day, city, tag FROM occ
""")

UNIQUE_TAGS_SQL = _with(_LOG_CTES, "SELECT tag FROM uniq")

UNIQUE_TAGS_REPORT_SQL = _with(_LOG_CTES, """
SELECT CAST(1 AS BIGINT) AS line_no, 'Unique tags: ' AS value
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY tag) AS BIGINT), tag FROM uniq
""")

CITY_TAGS_REPORT_SQL = _with(_LOG_CTES + """,
groups AS (
  SELECT city, day, list_sort(list_distinct(flatten(list(tags)))) AS tags
  FROM enriched GROUP BY city, day
),
placed AS (
  SELECT *, coalesce(sum(len(tags) + 1) OVER (
      ORDER BY city ASC NULLS FIRST, day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM groups
)""", """
SELECT CAST(off + 1 AS BIGINT) AS line_no, '####_' || coalesce(city, 'null') || '_' || day AS value
FROM placed
UNION ALL
SELECT CAST(off + 1 + i AS BIGINT), 'Tag : ' || tags[i]
FROM (SELECT off, tags, unnest(range(1, len(tags) + 1)) AS i FROM placed)
""")

CITY_DAY_TAG_COUNTS_SQL = _with(_LOG_CTES, """
SELECT city, day, tag, count(*) AS lines
FROM (SELECT log_file, line_no, city, day, unnest(list_distinct(tags)) AS tag FROM enriched)
GROUP BY city, day, tag
""")

TAG_DAY_COUNTS_SQL = _with(_LOG_CTES, """
SELECT tag, day, count(*) AS lines, count(DISTINCT city) AS cities
FROM (SELECT log_file, line_no, city, day, unnest(list_distinct(tags)) AS tag FROM enriched)
GROUP BY tag, day
""")

CITY_DAY_ACTIVITY_SQL = _with(_LOG_CTES, """
SELECT city, day, count(*) AS lines,
       count(*) FILTER (WHERE len(tags) = 0) AS untagged,
       count(DISTINCT tags_id) AS tag_lists,
       CAST(len(list_distinct(flatten(list(tags)))) AS BIGINT) AS distinct_tags
FROM enriched GROUP BY city, day
""")

APPROX_DISTINCT_TAGS_BY_CITY_DAY_SQL = _with(_LOG_CTES, """
SELECT city, day, CAST(len(list_distinct(flatten(list(tags)))) AS BIGINT) AS tags_estimate
FROM enriched GROUP BY city, day
""")

LOG_QUALITY_BY_FILE_SQL = _with(_LOG_CTES + """,
ranked AS (
  SELECT log_file, row_number() OVER (PARTITION BY value ORDER BY log_file, line_no) AS copy_no
  FROM bid_log
),
rep AS (SELECT log_file, count(*) FILTER (WHERE copy_no > 1) AS repeated FROM ranked GROUP BY log_file)""",
"""
SELECT l.log_file, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND l.city_id NOT IN (SELECT city_id FROM city_dict)) AS unknown_city,
       count(*) FILTER (WHERE reason IS NULL AND l.tags_id NOT IN (SELECT tags_id FROM tag_dict)) AS unknown_tags,
       any_value(r.repeated) AS repeated
FROM log_reasons l JOIN rep r USING (log_file)
GROUP BY l.log_file
""")

UNMATCHED_DICTIONARY_KEYS_SQL = _with(_LOG_CTES, """
SELECT 'city' AS kind, CAST(city_id AS BIGINT) AS id, count(*) AS log_lines, count(DISTINCT day) AS days
FROM parsed WHERE city_id NOT IN (SELECT city_id FROM city_dict) GROUP BY city_id
UNION ALL
SELECT 'tags', tags_id, count(*), count(DISTINCT day)
FROM parsed WHERE tags_id NOT IN (SELECT tags_id FROM tag_dict) GROUP BY tags_id
""")

REPEATED_LOG_LINES_SQL = """
SELECT value, count(*) AS copies,
       arg_min(log_file, (log_file, line_no)) AS first_file,
       arg_min(line_no, (log_file, line_no)) AS first_line_no,
       count(DISTINCT log_file) AS files
FROM bid_log GROUP BY value HAVING count(*) >= 2
"""

UNUSED_DICTIONARY_ENTRIES_SQL = _with(_LOG_CTES, """
SELECT 'keyword' AS dictionary, tags_id AS id, array_to_string(tags, ',') AS value
FROM tag_dict WHERE tags_id NOT IN (SELECT tags_id FROM parsed)
UNION ALL
SELECT 'city', CAST(city_id AS BIGINT), city
FROM city_dict WHERE city_id NOT IN (SELECT city_id FROM parsed)
""")

# Reply pages.  A page is readable when its status is 200 and its body is
# JSON with a top-level data array.
_PAGE_TEST = (
    "http_status = 200 AND body IS NOT NULL AND json_valid(body) "
    "AND json_type(body, '$.data') = 'ARRAY'"
)

_START = (
    "CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{4}}') "
    "THEN try_strptime({s}, '%Y-%m-%dT%H:%M:%S%z') "
    "WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({s} || '+0000', '%Y-%m-%dT%H:%M:%S%z') "
    "WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({s} || 'T00:00:00+0000', '%Y-%m-%dT%H:%M:%S%z') END"
)


def _utc(c: str) -> str:
    return f"make_timestamp(epoch_us({c}))"


_SEARCH_CTES = f"""
s_items AS (
  SELECT page_id, request_id, request_key, fetched_at, pos,
         json_extract(body, '$.data[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
        FROM search_replies WHERE {_PAGE_TEST})
),
decoded_search AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, request_id, request_key,
         {_utc('fetched_at')} AS fetched_at,
         e->>'id' AS event_id, e->>'name' AS name, e->>'description' AS description,
         CASE WHEN json_type(e, '$.attending_count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(e->>'attending_count' AS BIGINT) END AS attending_count,
         e->'place'->'location'->>'city' AS place_city,
         e->>'start_time' AS start_raw,
         {_utc(_START.format(s="(e->>'start_time')"))} AS start_time
  FROM s_items
  WHERE json_type(e) = 'OBJECT' AND e->>'id' IS NOT NULL
),
catalog AS (
  SELECT event_id, name, description, attending_count, place_city, start_time, fetched_at, requests
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, page_id DESC, pos ASC) AS rn,
           count(DISTINCT request_id) OVER (PARTITION BY event_id) AS requests
    FROM decoded_search
  ) WHERE rn = 1
),
events AS (
  SELECT event_id, name, description, coalesce(attending_count, 0) AS attending_count,
         coalesce(place_city, 'Unknown') AS city,
         coalesce(strftime(start_time, '%Y-%m-%d'), '2000-01-01') AS day,
         list_distinct(list_transform(
             regexp_extract_all(concat_ws(' ', name, description), '[A-Za-z0-9_]+'), lambda w: lower(w))) AS words
  FROM catalog
),
tag_w AS (
  SELECT tag, list_distinct(list_transform(regexp_extract_all(tag, '[A-Za-z0-9_]+'), lambda w: lower(w))) AS words
  FROM uniq
),
matched AS (
  SELECT t.tag, e.event_id, e.name, e.description, e.attending_count, e.city, e.day
  FROM tag_w t, events e
  WHERE len(t.words) > 0 AND list_has_all(e.words, t.words)
)"""

_WORD_CTES = f""",
desc_words AS (
  SELECT tag, city, day, event_id, lower(w) AS word
  FROM (SELECT tag, city, day, event_id,
               unnest(regexp_extract_all(description, '[A-Za-z0-9_]+')) AS w FROM matched)
  WHERE NOT regexp_full_match(w, '[0-9]+') AND w NOT IN {_STOP}
),
wc AS (SELECT tag, city, day, word, count(*) AS count FROM desc_words GROUP BY tag, city, day, word),
tw AS (
  SELECT * FROM (
    SELECT tag, city, day, CAST(row_number() OVER (
        PARTITION BY tag, city, day ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
    FROM wc) WHERE rank <= 10
),
summary AS (
  SELECT g.tag, g.city, g.day, g.total_attending,
         coalesce(n.top_words, []) AS top_words
  FROM (SELECT tag, city, day, CAST(sum(attending_count) AS BIGINT) AS total_attending
        FROM matched GROUP BY tag, city, day) g
  LEFT JOIN (SELECT tag, city, day, list({{'word': word, 'count': count}} ORDER BY rank) AS top_words
             FROM tw GROUP BY tag, city, day) n
  USING (tag, city, day)
)"""

_EVENT_CTES = _LOG_CTES + "," + _SEARCH_CTES

DECODE_SEARCH_REPLIES_SQL = _with(_SEARCH_CTES.split(",\ncatalog AS")[0], """
SELECT page_id, pos, request_id, request_key, fetched_at, event_id, name, description,
       attending_count, place_city, start_raw, start_time
FROM decoded_search
""")

EVENT_CATALOG_SQL = _with(_SEARCH_CTES.split(",\nevents AS")[0], "SELECT * FROM catalog")

EVENT_WORD_INDEX_SQL = _with(_SEARCH_CTES.split(",\nevents AS")[0], """
SELECT word, event_id, count(*) AS occurrences
FROM (SELECT event_id, lower(unnest(regexp_extract_all(concat_ws(' ', name, description), '[A-Za-z0-9_]+'))) AS word FROM catalog)
GROUP BY word, event_id""")

EVENT_HISTORY_SQL = _with(_SEARCH_CTES.split(",\ncatalog AS")[0], """
SELECT event_id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, name, description, attending_count, place_city, start_time,
       attending_count - lag(attending_count) OVER w AS attending_change
FROM (SELECT *, row_number() OVER t = 1 OR name IS DISTINCT FROM lag(name) OVER t
             OR description IS DISTINCT FROM lag(description) OVER t
             OR attending_count IS DISTINCT FROM lag(attending_count) OVER t
             OR place_city IS DISTINCT FROM lag(place_city) OVER t
             OR start_time IS DISTINCT FROM lag(start_time) OVER t AS is_new
      FROM (SELECT * FROM decoded_search QUALIFY row_number() OVER
            (PARTITION BY event_id, fetched_at ORDER BY page_id DESC NULLS LAST, pos) = 1)
      WINDOW t AS (PARTITION BY event_id ORDER BY fetched_at NULLS FIRST))
WHERE is_new
WINDOW w AS (PARTITION BY event_id ORDER BY fetched_at NULLS FIRST)""")

TAG_EVENTS_SQL = _with(_EVENT_CTES, "SELECT * FROM matched")

UNKNOWN_CITY_EVENTS_SQL = _with(_EVENT_CTES, "SELECT * FROM matched WHERE city = 'Unknown'")

TAG_MATCH_COUNTS_SQL = _with(_EVENT_CTES, """
SELECT u.tag, count(m.event_id) AS events,
       count(m.event_id) FILTER (WHERE m.city = 'Unknown') AS unknown_city,
       count(m.event_id) FILTER (WHERE m.day = '2000-01-01') AS undated,
       CAST(coalesce(sum(m.attending_count), 0) AS BIGINT) AS attending
FROM uniq u LEFT JOIN matched m USING (tag) GROUP BY u.tag
""")

SEARCH_MATCH_AUDIT_SQL = _with(_EVENT_CTES, """
SELECT coalesce(s.tag, r.tag) AS tag, coalesce(s.event_id, r.event_id) AS event_id,
       s.tag IS NOT NULL AS by_service, r.tag IS NOT NULL AS by_rule
FROM (SELECT DISTINCT request_key AS tag, event_id FROM decoded_search
      WHERE request_key IN (SELECT tag FROM uniq)) s
FULL JOIN (SELECT tag, event_id FROM matched) r ON s.tag = r.tag AND s.event_id = r.event_id
""")

ATTENDANCE_BY_TAG_CITY_DAY_SQL = _with(_EVENT_CTES, """
SELECT tag, city, day, CAST(sum(attending_count) AS BIGINT) AS total_attending, count(*) AS events
FROM matched GROUP BY tag, city, day
""")

MERGED_DESCRIPTIONS_SQL = _with(_EVENT_CTES, """
SELECT tag, city, day,
       coalesce(string_agg(description, ' ' ORDER BY event_id), '') AS description
FROM matched GROUP BY tag, city, day
""")

WORD_COUNTS_SQL = _with(_EVENT_CTES + _WORD_CTES, "SELECT tag, city, day, word, count FROM wc")

TOP_WORDS_SQL = _with(_EVENT_CTES + _WORD_CTES, "SELECT tag, city, day, rank, word, count FROM tw")

APPROX_TOP_WORDS_SQL = _with(_EVENT_CTES + _WORD_CTES,
                             "SELECT tag, city, day, word, count AS count_estimate FROM tw")

TOP_WORDS_CASE_FOLDED_SQL = _with(
    _EVENT_CTES + _WORD_CTES.replace(f"w NOT IN {_STOP}", f"lower(w) NOT IN {_STOP}"),
    "SELECT tag, city, day, rank, word, count FROM tw")

EVENT_SUMMARY_SQL = _with(_EVENT_CTES + _WORD_CTES, "SELECT * FROM summary")

UNKNOWN_CITY_SUMMARY_SQL = _with(_EVENT_CTES + _WORD_CTES, "SELECT * FROM summary WHERE city = 'Unknown'")

EVENT_SUMMARY_REPORT_SQL = _with(_EVENT_CTES + _WORD_CTES, """
SELECT CAST(row_number() OVER (ORDER BY tag, city, day) AS BIGINT) AS line_no,
       'TAG : ' || tag || ',      CITY : ' || city || ',      DATE : ' || day
       || ',      ATTENDS : ' || CAST(total_attending AS VARCHAR) || ',        TOKEN_MAP : '
       || coalesce(array_to_string(list_transform(top_words, lambda x: x.word || ':' || CAST(x.count AS VARCHAR) || ' '), ''), '')
       AS value
FROM summary
""")

TOP_WORDS_BY_TAG_SQL = _with(_EVENT_CTES + _WORD_CTES, """
SELECT * FROM (
  SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
         word, count
  FROM (SELECT tag, word, count(*) AS count FROM desc_words GROUP BY tag, word)
) WHERE rank <= 10
""")

EVENT_SUMMARY_FROM_SEARCH_SQL = _with(
    _EVENT_CTES.replace(
        "FROM tag_w t, events e\n  WHERE len(t.words) > 0 AND list_has_all(e.words, t.words)",
        "FROM (SELECT DISTINCT request_key AS tag, event_id FROM decoded_search\n"
        "        WHERE request_key IN (SELECT tag FROM uniq)) t JOIN events e USING (event_id)",
    ).replace("SELECT t.tag, e.event_id,", "SELECT t.tag, event_id,") + _WORD_CTES,
    "SELECT * FROM summary")

_ATTENDEE_CTES = f"""
a_items AS (
  SELECT page_id, request_id, event_id, fetched_at, pos,
         json_extract(body, '$.data[' || pos || ']') AS p
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
        FROM attendee_replies WHERE {_PAGE_TEST})
),
decoded_att AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, request_id, event_id, {_utc('fetched_at')} AS fetched_at,
         p->>'id' AS user_id, p->>'name' AS user_name
  FROM a_items WHERE json_type(p) = 'OBJECT' AND p->>'id' IS NOT NULL
),
attended AS (SELECT DISTINCT event_id, user_id, user_name FROM decoded_att)"""

_ALL_CTES = _EVENT_CTES + "," + _ATTENDEE_CTES + """,
tag_att AS (
  SELECT m.tag, m.event_id, a.user_id, a.user_name
  FROM matched m JOIN attended a USING (event_id)
),
counts AS (SELECT user_id, user_name, count(*) AS count FROM tag_att GROUP BY user_id, user_name),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id ASC, user_name ASC NULLS LAST) AS BIGINT) AS rank,
         user_id, user_name, count
  FROM counts
)"""

DECODE_ATTENDEE_REPLIES_SQL = _with(_ATTENDEE_CTES, "SELECT * FROM decoded_att")

ATTENDANCE_SQL = _with(_ATTENDEE_CTES, "SELECT * FROM attended")

NAMESAKES_SQL = _with(_ATTENDEE_CTES, """
SELECT user_name, count(DISTINCT user_id) AS ids, count(DISTINCT event_id) AS events
FROM attended WHERE user_name IS NOT NULL GROUP BY user_name HAVING count(DISTINCT user_id) >= 2
""")

RENAMED_USERS_SQL = _with(_ATTENDEE_CTES, """
SELECT user_id, list_sort(list_distinct(list(user_name))) AS names, count(DISTINCT event_id) AS events
FROM attended GROUP BY user_id HAVING count(DISTINCT user_name) >= 2
""")

TAG_ATTENDANCE_SQL = _with(_ALL_CTES, "SELECT * FROM tag_att")

FLATTEN_ATTENDEES_SQL = TAG_ATTENDANCE_SQL

FLATTEN_EVENTS_SQL = TAG_EVENTS_SQL

ATTENDEE_COUNTS_SQL = _with(_ALL_CTES, "SELECT * FROM counts")

RANKED_ATTENDEES_SQL = _with(_ALL_CTES, "SELECT * FROM ranked")

FREQUENT_ATTENDEES_SQL = _with(_ALL_CTES, "SELECT * FROM ranked WHERE rank <= 20")

ATTENDEE_REPORT_SQL = _with(_ALL_CTES, """
SELECT count, user_id AS id, user_name AS name FROM ranked WHERE rank <= 20
""")

FREQUENT_ATTENDEES_DISTINCT_EVENTS_SQL = _with(_ALL_CTES, """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id ASC, user_name ASC NULLS LAST) AS BIGINT) AS rank,
         user_id, user_name, count
  FROM (SELECT user_id, user_name, count(DISTINCT event_id) AS count FROM tag_att GROUP BY user_id, user_name)
) WHERE rank <= 20
""")

DISTINCT_ATTENDEES_BY_TAG_SQL = _with(_ALL_CTES, """
SELECT tag, count(DISTINCT (user_id, user_name)) AS people, count(DISTINCT event_id) AS events
FROM tag_att GROUP BY tag
""")

APPROX_DISTINCT_ATTENDEES_BY_TAG_SQL = _with(_ALL_CTES, """
SELECT tag, count(DISTINCT (user_id, user_name)) AS people_estimate FROM tag_att GROUP BY tag
""")

#: Exact numbers that the estimates of audience_reach come near to.
AUDIENCE_REACH_SQL = _with(_ALL_CTES.rstrip() + ",", """
came AS (SELECT DISTINCT a.tag, CAST(m.day AS DATE) AS day, a.user_id, a.user_name
           FROM tag_att a JOIN matched m USING (tag, event_id) WHERE m.day <> '2000-01-01')
SELECT d.tag, strftime(d.day, '%Y-%m-%d') AS day, count(DISTINCT (c.user_id, c.user_name)) AS reach_estimate
FROM (SELECT DISTINCT tag, day FROM came) d
JOIN came c ON c.tag = d.tag AND c.day BETWEEN d.day - 6 AND d.day
GROUP BY d.tag, d.day""")

LISTED_ATTENDANCE_BY_TAG_CITY_DAY_SQL = _with(_ALL_CTES, """
SELECT g.tag, g.city, g.day, g.reported,
       coalesce(l.listed, 0) AS listed, coalesce(l.events_listed, 0) AS events_listed
FROM (SELECT tag, city, day, CAST(sum(attending_count) AS BIGINT) AS reported
      FROM matched GROUP BY tag, city, day) g
LEFT JOIN (SELECT m.tag, m.city, m.day, count(DISTINCT (a.user_id, a.user_name)) AS listed,
                  count(DISTINCT m.event_id) AS events_listed
           FROM matched m JOIN attended a USING (event_id) GROUP BY m.tag, m.city, m.day) l
USING (tag, city, day)
""")

ATTENDANCE_GAP_SQL = _with(_SEARCH_CTES.split(",\nevents AS")[0] + "," + _ATTENDEE_CTES, """
SELECT c.event_id, c.attending_count AS reported,
       coalesce(l.listed, 0) AS listed,
       c.event_id IN (SELECT event_id FROM attendee_replies) AS requested,
       coalesce(l.listed, 0) - c.attending_count AS gap
FROM catalog c
LEFT JOIN (SELECT event_id, count(DISTINCT user_id) AS listed FROM attended GROUP BY event_id) l
USING (event_id)
""")

# Page verdicts and request completeness over both services.
_PAGE_CTES = """
pages AS (
  SELECT 'search' AS source, page_id, request_id, request_key, page_no, fetched_at, http_status, body
  FROM search_replies
  UNION ALL
  SELECT 'attendee', page_id, request_id, event_id, page_no, fetched_at, http_status, body
  FROM attendee_replies
),
verdict AS (
  SELECT *,
         CASE WHEN http_status <> 200 THEN 'status'
              WHEN body IS NULL THEN 'no_body'
              WHEN NOT json_valid(body) THEN 'bad_json'
              WHEN coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data' END AS reason,
         CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
              THEN json_extract(body, '$.paging.next') IS NOT NULL
                   AND json_type(body, '$.paging.next') <> 'NULL' ELSE false END AS has_next
  FROM pages
),
req AS (
  SELECT source, request_id, min(request_key) AS request_key,
         count(DISTINCT page_no) AS pages,
         count(DISTINCT page_no) FILTER (WHERE reason IS NULL) AS good_pages,
         max(page_no) AS max_page_no,
         max(page_no) FILTER (WHERE reason IS NULL) AS m,
         min(page_no) FILTER (WHERE reason IS NULL) AS m0,
         bool_or(reason IS NULL AND has_next) AS any_next,
         min(fetched_at) AS requested_at
  FROM verdict GROUP BY source, request_id
),
req_status AS (
  SELECT r.*,
         coalesce(r.good_pages > 0 AND r.m0 = 0 AND r.good_pages = r.m + 1
                  AND NOT EXISTS (SELECT 1 FROM verdict v
                                  WHERE v.source = r.source AND v.request_id = r.request_id
                                    AND v.reason IS NULL AND v.page_no = r.m AND v.has_next), false) AS complete
  FROM req r
)"""

BAD_REPLY_PAGES_SQL = _with(_PAGE_CTES, """
SELECT source, page_id, request_id, request_key, http_status, reason FROM verdict WHERE reason IS NOT NULL
""")

REPLY_PAGE_GAPS_SQL = _with(_PAGE_CTES, """
SELECT source, request_id, request_key, pages, good_pages, max_page_no FROM req_status WHERE NOT complete
""")

ATTENDANCE_LATEST_SQL = _with(_ATTENDEE_CTES + "," + _PAGE_CTES, """
SELECT DISTINCT d.event_id, d.user_id, d.user_name
FROM decoded_att d
JOIN (SELECT request_key AS event_id, arg_max(request_id, (requested_at, request_id)) AS request_id
      FROM req_status WHERE source = 'attendee' AND complete GROUP BY request_key) l
  USING (event_id, request_id)
""")

PENDING_LOOKUPS_SQL = _with(_EVENT_CTES + "," + _PAGE_CTES, """
SELECT 'search' AS kind, tag AS lookup_key FROM uniq
WHERE tag NOT IN (SELECT request_key FROM req_status WHERE source = 'search' AND complete)
UNION ALL
SELECT DISTINCT 'attendees', event_id FROM matched
WHERE event_id NOT IN (SELECT request_key FROM req_status WHERE source = 'attendee' AND complete)
""")

EVENTS_BY_TAG_SQL = _with(_EVENT_CTES, """
SELECT u.tag,
       coalesce(list({'event_id': m.event_id, 'name': m.name, 'description': m.description,
                      'attending_count': m.attending_count, 'city': m.city, 'day': m.day}
                     ORDER BY m.event_id) FILTER (WHERE m.event_id IS NOT NULL), []) AS events
FROM uniq u LEFT JOIN matched m USING (tag) GROUP BY u.tag
""")

ATTENDEES_BY_EVENT_SQL = _with(_ALL_CTES, """
SELECT m.tag, m.event_id,
       coalesce(list({'user_id': a.user_id, 'user_name': a.user_name}
                     ORDER BY a.user_id, a.user_name NULLS LAST) FILTER (WHERE a.user_id IS NOT NULL), [])
         AS attendees
FROM matched m LEFT JOIN attended a USING (event_id) GROUP BY m.tag, m.event_id
""")

# Query name -> statement, for every query these statements can state.
STATEMENTS = {
    "keyword_dictionary": KEYWORD_DICTIONARY_SQL,
    "city_dictionary": CITY_DICTIONARY_SQL,
    "dictionary_rejects": DICTIONARY_REJECTS_SQL,
    "dictionary_conflicts": DICTIONARY_CONFLICTS_SQL,
    "parsed_logs": PARSED_LOGS_SQL,
    "log_rejects": LOG_REJECTS_SQL,
    "enriched_logs": ENRICHED_LOGS_SQL,
    "city_day_tags": CITY_DAY_TAGS_SQL,
    "tag_occurrences": TAG_OCCURRENCES_SQL,
    "unique_tags": UNIQUE_TAGS_SQL,
    "unique_tags_report": UNIQUE_TAGS_REPORT_SQL,
    "city_tags_report": CITY_TAGS_REPORT_SQL,
    "city_day_tag_counts": CITY_DAY_TAG_COUNTS_SQL,
    "tag_day_counts": TAG_DAY_COUNTS_SQL,
    "city_day_activity": CITY_DAY_ACTIVITY_SQL,
    "log_quality_by_file": LOG_QUALITY_BY_FILE_SQL,
    "unmatched_dictionary_keys": UNMATCHED_DICTIONARY_KEYS_SQL,
    "repeated_log_lines": REPEATED_LOG_LINES_SQL,
    "unused_dictionary_entries": UNUSED_DICTIONARY_ENTRIES_SQL,
    "decode_search_replies": DECODE_SEARCH_REPLIES_SQL,
    "decode_attendee_replies": DECODE_ATTENDEE_REPLIES_SQL,
    "bad_reply_pages": BAD_REPLY_PAGES_SQL,
    "reply_page_gaps": REPLY_PAGE_GAPS_SQL,
    "event_catalog": EVENT_CATALOG_SQL,
    "tag_events": TAG_EVENTS_SQL,
    "events_by_tag": EVENTS_BY_TAG_SQL,
    "flatten_events": FLATTEN_EVENTS_SQL,
    "tag_match_counts": TAG_MATCH_COUNTS_SQL,
    "search_match_audit": SEARCH_MATCH_AUDIT_SQL,
    "unknown_city_events": UNKNOWN_CITY_EVENTS_SQL,
    "event_summary": EVENT_SUMMARY_SQL,
    "attendance_by_tag_city_day": ATTENDANCE_BY_TAG_CITY_DAY_SQL,
    "merged_descriptions": MERGED_DESCRIPTIONS_SQL,
    "word_counts": WORD_COUNTS_SQL,
    "top_words": TOP_WORDS_SQL,
    "top_words_case_folded": TOP_WORDS_CASE_FOLDED_SQL,
    "unknown_city_summary": UNKNOWN_CITY_SUMMARY_SQL,
    "event_summary_report": EVENT_SUMMARY_REPORT_SQL,
    "top_words_by_tag": TOP_WORDS_BY_TAG_SQL,
    "event_summary_from_search": EVENT_SUMMARY_FROM_SEARCH_SQL,
    "attendance": ATTENDANCE_SQL,
    "tag_attendance": TAG_ATTENDANCE_SQL,
    "attendees_by_event": ATTENDEES_BY_EVENT_SQL,
    "flatten_attendees": FLATTEN_ATTENDEES_SQL,
    "attendee_counts": ATTENDEE_COUNTS_SQL,
    "ranked_attendees": RANKED_ATTENDEES_SQL,
    "frequent_attendees": FREQUENT_ATTENDEES_SQL,
    "frequent_attendees_distinct_events": FREQUENT_ATTENDEES_DISTINCT_EVENTS_SQL,
    "attendee_report": ATTENDEE_REPORT_SQL,
    "attendance_gap": ATTENDANCE_GAP_SQL,
    "namesakes": NAMESAKES_SQL,
    "renamed_users": RENAMED_USERS_SQL,
    "pending_lookups": PENDING_LOOKUPS_SQL,
    "distinct_attendees_by_tag": DISTINCT_ATTENDEES_BY_TAG_SQL,
    "listed_attendance_by_tag_city_day": LISTED_ATTENDANCE_BY_TAG_CITY_DAY_SQL,
}
