"""DuckDB SQL stating what each report returns, used as an independent check.

Each statement runs over the input tables registered as views under their
own names (``feed_messages``, ``topic_records`` and so on).  The common
table expressions restate the decoding rules in DuckDB's JSON, regex and
list functions, so a disagreement points at one side's reading of a rule.
Reports whose result is approximate, learned or iterative (sketches,
similarity search, language guesses, graph ranks) have no statement here;
their tests check them against exact computations instead.
"""

from __future__ import annotations

from feedlane.operators.states import STATES

# Token, folder-name and line patterns (RE2 syntax, same meaning as in Spark).
_TOKEN = r"[#@]?[\p{L}\p{N}_]+"
_BATCH_DIR = r"(?:^|/)(?:record-|batch_ms=)([0-9]+)(?:/|$)"
_LOSSLESS = r"(?s)^([^,]*),([^,]*),(.*),([^,]*)$"
_INT = r"^[+-]?[0-9]+$"
_CREATED = "%a %b %d %H:%M:%S %z %Y"

STATES_BY_NAME = str({code.lower(): code for code in STATES} | {name.lower(): code for code, name in STATES.items()})

# Feed messages classified and decoded into flat posts.
DECODED_POSTS_CTE = rf"""
classified AS (
  SELECT msg_id, received_at, value,
         coalesce(regexp_matches(value, '^[ \t\n\r]*\{{')
                  AND regexp_matches(value, '\}}[ \t\n\r]*$')
                  AND json_valid(value), false) AS ok
  FROM feed_messages
),
decoded AS (
  SELECT msg_id, received_at,
    coalesce(CAST(json_extract_string(jv, '$.id') AS BIGINT), 0) AS id,
    json_extract_string(jv, '$.text') AS text,
    json_extract_string(jv, '$.lang') AS lang,
    CASE WHEN json_type(jv, '$.user') = 'OBJECT'
         THEN coalesce(CAST(json_extract_string(jv, '$.user.id') AS BIGINT), 0) END AS user_id,
    json_extract_string(jv, '$.user.name') AS user_name,
    json_extract_string(jv, '$.user.screen_name') AS screen_name,
    json_extract_string(jv, '$.user.location') AS location,
    CASE WHEN json_type(jv, '$.user') = 'OBJECT'
         THEN coalesce(CAST(json_extract_string(jv, '$.user.followers_count') AS INTEGER), 0)
         END AS followers,
    CAST(CAST(json_extract_string(jv, '$.coordinates.coordinates[0]') AS DOUBLE) AS FLOAT) AS lon,
    CAST(CAST(json_extract_string(jv, '$.coordinates.coordinates[1]') AS DOUBLE) AS FLOAT) AS lat,
    json_extract_string(jv, '$.created_at') AS created_at,
    regexp_extract_all(lower(json_extract_string(jv, '$.text')), '{_TOKEN}') AS toks,
    try_strptime(json_extract_string(jv, '$.created_at'), '{_CREATED}') AS created_ts
  FROM (SELECT *, CASE WHEN ok THEN value END AS jv FROM classified) WHERE ok
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, msg_id) AS rn
    FROM decoded WHERE id <> 0) WHERE rn = 1
)"""

# The tracked subject: (#covid and vaccine) or (#covid19 and vaccine).
KEYWORD_MATCH = """coalesce(
  (list_has_any(toks, ['#covid']) AND list_has_any(toks, ['vaccine', '#vaccine', '@vaccine']))
  OR (list_has_any(toks, ['#covid19']) AND list_has_any(toks, ['vaccine', '#vaccine', '@vaccine'])),
  false)"""

LOCATION_MATCH = "coalesce(contains(location, 'USA'), false)"

LINE_OF_POST = """CAST(id AS VARCHAR) || ',' || coalesce(lang, 'null') || ',' ||
  coalesce(replace(replace(location, chr(13), ' '), chr(10), ' '), 'null') || ',' ||
  coalesce(CAST(followers AS VARCHAR), 'null')"""

# Topic records decoded as the keyed upsert reads them (JSON or line).
TOPIC_POSTS_CTE = rf"""
topic_text AS (
  SELECT *, CASE WHEN is_json AND json_ok THEN text_value END AS jv FROM (
    SELECT *, coalesce(regexp_matches(text_value, '\}}[ \t\n\r]*$')
                       AND json_valid(text_value), false) AS json_ok
    FROM (SELECT *, decode(value) AS text_value,
                 coalesce(regexp_matches(decode(value), '^[ \t\n\x0B\f\r]*\{{'), false) AS is_json
          FROM topic_records))
),
topic_decoded AS (
  SELECT key, topic, "partition", "offset", "timestamp", text_value, is_json,
    CASE WHEN is_json THEN json_ok
    ELSE regexp_matches(text_value, '{_LOSSLESS}') END AS parsed_ok,
    CASE WHEN is_json THEN coalesce(CAST(json_extract_string(jv, '$.id') AS BIGINT), 0)
    WHEN regexp_matches(regexp_extract(text_value, '{_LOSSLESS}', 1), '{_INT}')
      THEN TRY_CAST(regexp_extract(text_value, '{_LOSSLESS}', 1) AS BIGINT) END AS id,
    CASE WHEN is_json THEN json_extract_string(jv, '$.lang')
    ELSE nullif(regexp_extract(text_value, '{_LOSSLESS}', 2), 'null') END AS lang,
    CASE WHEN is_json THEN json_extract_string(jv, '$.user.location')
    ELSE nullif(regexp_extract(text_value, '{_LOSSLESS}', 3), 'null') END AS location
  FROM topic_text
),
topic_posts AS (
  SELECT *, 'rowkey.' || id || '.' || lang || '.' || location || '.' AS row_key
  FROM topic_decoded
  WHERE parsed_ok AND id IS NOT NULL AND lang IS NOT NULL AND location IS NOT NULL
)"""

# Newest version of each keyed cell, and rows rebuilt from them.
KEYED_ROWS_CTE = """
newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM keyed_cells GROUP BY row_key, family, qualifier
),
keyed_rows AS (
  SELECT row_key,
    CASE WHEN octet_length(max(value) FILTER (WHERE qualifier = 'id')) = 8 THEN
      CAST(CAST(('0x' || hex(max(value) FILTER (WHERE qualifier = 'id'))) AS UBIGINT) AS HUGEINT)
      - CASE WHEN CAST(('0x' || hex(max(value) FILTER (WHERE qualifier = 'id'))) AS UBIGINT)
                  >= CAST(9223372036854775808 AS UBIGINT)
             THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END END AS id_wide,
    decode(max(value) FILTER (WHERE qualifier = 'lang')) AS lang,
    decode(max(value) FILTER (WHERE qualifier = 'location')) AS location
  FROM newest
  WHERE family = 'twitter' AND qualifier IN ('id', 'lang', 'location')
  GROUP BY row_key
)"""


def _key_to_id(col: str) -> str:
    """SQL reading an 8-byte big-endian two's-complement blob as BIGINT."""
    u = f"CAST(('0x' || hex({col})) AS UBIGINT)"
    return (f"CASE WHEN octet_length({col}) = 8 THEN CAST(CAST({u} AS HUGEINT) - "
            f"CASE WHEN {u} >= CAST(9223372036854775808 AS UBIGINT) "
            f"THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) END")


def _posts(sql: str) -> str:
    return f"WITH {DECODED_POSTS_CTE}\n{sql}"


def _hashtags(text_expr: str) -> str:
    return (f"list_distinct(list_filter(regexp_extract_all(lower({text_expr}), '{_TOKEN}'), "
            f"lambda t: starts_with(t, '#')))")


JSON_DECODE_SQL = _posts("""
SELECT msg_id, id, text, lang, user_id, user_name, screen_name, location, followers, lon, lat,
       created_at FROM decoded""")

FEED_QUARANTINE_SQL = _posts("""
SELECT msg_id, reason, value FROM (
  SELECT msg_id, value, CASE
    WHEN NOT ok THEN 'not_json'
    WHEN coalesce(json_type(jv, '$.id'), 'NULL') = 'NULL' THEN 'no_id'
    WHEN coalesce(json_type(jv, '$.user'), 'NULL') = 'NULL' THEN 'no_user'
    WHEN coalesce(json_type(jv, '$.user.location'), 'NULL') = 'NULL' THEN 'no_location'
    END AS reason
  FROM (SELECT *, CASE WHEN ok THEN value END AS jv FROM classified)) WHERE reason IS NOT NULL""")

KEYWORD_FILTER_SQL = _posts(f"SELECT msg_id, id, text FROM decoded WHERE id <> 0 AND {KEYWORD_MATCH}")

LOCATION_FILTER_SQL = _posts(f"SELECT msg_id, id, location FROM decoded WHERE {LOCATION_MATCH}")

BBOX_FILTER_SQL = _posts("""
SELECT msg_id, id, lon, lat FROM decoded
WHERE CAST(lon AS DOUBLE) BETWEEN CAST(-161.75583 AS DOUBLE) AND CAST(-68.01197 AS DOUBLE)
  AND CAST(lat AS DOUBLE) BETWEEN CAST(19.50139 AS DOUBLE) AND CAST(64.85694 AS DOUBLE)""")

LINE_ENCODE_SQL = _posts(f"SELECT msg_id, {LINE_OF_POST} AS line FROM decoded WHERE user_id IS NOT NULL")

ROW_KEY_SQL = _posts("""
SELECT msg_id, id, 'rowkey.' || id || '.' || lang || '.' || location || '.' AS row_key
FROM decoded WHERE id <> 0 AND user_id IS NOT NULL AND lang IS NOT NULL AND location IS NOT NULL""")

FIRST_PER_ID_SQL = _posts("SELECT id, lon, lat, created_at, text FROM firsts")

RESULT_PREVIEW_SQL = _posts("SELECT id, lon, lat, created_at, text FROM firsts ORDER BY id LIMIT 20")

POSTS_PER_LANGUAGE_SQL = _posts("""
SELECT lang, count(*) AS posts, count(DISTINCT user_id) AS users FROM firsts GROUP BY lang""")

LOCATION_COUNTS_SQL = _posts("""
SELECT location, count(*) AS posts, contains(location, 'USA') AS has_usa
FROM firsts WHERE location IS NOT NULL GROUP BY location""")

_PROFILE_CTE = """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, msg_id DESC) AS r
    FROM decoded WHERE id <> 0 AND user_id IS NOT NULL) WHERE r = 1
),
user_counts AS (
  SELECT user_id, count(DISTINCT id) AS posts, min(received_at) AS first_seen,
         max(received_at) AS last_seen
  FROM decoded WHERE id <> 0 AND user_id IS NOT NULL GROUP BY user_id
),
profile AS (
  SELECT l.user_id, l.user_name, l.screen_name, l.location, l.followers, c.posts,
         c.first_seen, c.last_seen
  FROM latest l JOIN user_counts c USING (user_id)
)"""

LATEST_USER_PROFILE_SQL = f"WITH {DECODED_POSTS_CTE}{_PROFILE_CTE}\nSELECT * FROM profile"

TOP_USERS_BY_POSTS_SQL = f"""WITH {DECODED_POSTS_CTE}{_PROFILE_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank,
         user_id, screen_name, posts FROM profile) WHERE rank <= 10"""

USER_LOCATION_HISTORY_SQL = _posts("""
, seq AS (
  SELECT user_id, received_at, msg_id, location,
         lag(location) OVER w AS prev_loc, row_number() OVER w AS n
  FROM decoded WHERE id <> 0 AND user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY received_at, msg_id)
), starts AS (
  SELECT user_id, received_at AS valid_from, msg_id, location FROM seq
  WHERE n = 1 OR prev_loc IS DISTINCT FROM location
)
SELECT user_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, msg_id) AS valid_to,
       location,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, msg_id) IS NULL AS is_current
FROM starts""")

HASHTAG_COUNTS_SQL = _posts(f"""
SELECT tag AS hashtag, count(*) AS posts
FROM (SELECT id, unnest({_hashtags('text')}) AS tag FROM firsts) GROUP BY tag""")

HASHTAG_DAILY_COUNTS_SQL = _posts(f"""
SELECT CAST(timezone('UTC', created_ts) AS DATE) AS day, tag AS hashtag, count(DISTINCT id) AS posts
FROM (SELECT id, created_ts, unnest({_hashtags('text')}) AS tag FROM firsts)
WHERE created_ts IS NOT NULL GROUP BY ALL""")

_POST_TAGS = f"""
, tagged AS (
  SELECT id, unnest({_hashtags('text')}) AS tag FROM firsts
), alone AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag)"""

HASHTAG_ASSOCIATIONS_SQL = _posts(f"""{_POST_TAGS}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts,
       CAST(count(*) * (SELECT count(DISTINCT id) FROM tagged) AS DOUBLE) / (any_value(x.n) * any_value(y.n)) AS lift
FROM tagged a JOIN tagged b ON a.id = b.id AND encode(a.tag) < encode(b.tag)
JOIN alone x ON x.tag = a.tag JOIN alone y ON y.tag = b.tag
GROUP BY a.tag, b.tag""")

TRENDING_HASHTAGS_SQL = f"""WITH daily AS ({HASHTAG_DAILY_COUNTS_SQL}), risen AS (
  SELECT day, hashtag, posts,
         CAST(coalesce((SELECT sum(p.posts) FROM daily p WHERE p.hashtag = d.hashtag
                        AND p.day BETWEEN d.day - 7 AND d.day - 1), 0) AS BIGINT) AS previous
  FROM daily d)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, posts, previous, posts - previous / CAST(7 AS DOUBLE) AS rise
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * posts - previous DESC, encode(hashtag)) AS rank
      FROM risen WHERE 7 * posts > previous) WHERE rank <= 10"""

AUTHOR_RETENTION_SQL = _posts("""
, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', received_at)) AS DATE) AS week
  FROM decoded WHERE id <> 0 AND user_id IS NOT NULL
), cohort AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id)
SELECT c.cohort_week, CAST(k AS INTEGER) AS weeks_later, count(DISTINCT a.user_id) AS authors,
       CAST(count(DISTINCT a.user_id) AS DOUBLE) / count(DISTINCT c.user_id) AS share
FROM cohort c CROSS JOIN range(1000) AS r(k)
LEFT JOIN active a ON a.user_id = c.user_id AND a.week = c.cohort_week + 7 * CAST(k AS INTEGER)
WHERE c.cohort_week + 7 * CAST(k AS INTEGER) <= (SELECT max(week) FROM active)
GROUP BY c.cohort_week, k""")

POSTS_PER_BOX_SQL = _posts("""
SELECT b.box_id, b.name, count(DISTINCT d.id) AS posts
FROM geo_boxes b LEFT JOIN decoded d
  ON d.id <> 0 AND d.lon IS NOT NULL AND d.lat IS NOT NULL
 AND CAST(d.lon AS DOUBLE) BETWEEN b.west AND b.east
 AND CAST(d.lat AS DOUBLE) BETWEEN b.south AND b.north
GROUP BY b.box_id, b.name""")

GEO_GRID_COUNTS_SQL = _posts("""
, pts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, msg_id) AS r
    FROM decoded WHERE id <> 0 AND lon IS NOT NULL AND lat IS NOT NULL) WHERE r = 1
)
SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat,
       count(*) AS posts FROM pts GROUP BY ALL""")

_NORM = r"regexp_replace(regexp_replace(lower(text), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')"

DUPLICATE_TEXTS_SQL = _posts(f"""
, t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, msg_id) AS r
    FROM decoded WHERE id <> 0 AND text IS NOT NULL) WHERE r = 1
)
SELECT norm_text, count(*) AS posts, count(DISTINCT user_id) AS users, min(id) AS first_id
FROM (SELECT id, user_id, {_NORM} AS norm_text FROM t)
GROUP BY norm_text HAVING count(*) >= 2""")

PHRASE_MATCH_COUNTS_SQL = _posts("""
, phrases AS (
  SELECT phrase_id, phrase,
         list_distinct(list_filter(string_split(regexp_replace(trim(lower(phrase)), ' +', ' ', 'g'), ' '),
                                   lambda x: x <> '')) AS terms
  FROM track_phrases WHERE active
), msg AS (
  SELECT id, toks FROM decoded WHERE id <> 0 AND text IS NOT NULL
), hits AS (
  SELECT p.phrase_id, m.id FROM phrases p, msg m
  WHERE len(p.terms) > 0 AND len(list_filter(p.terms, lambda x: CASE WHEN starts_with(x, '#')
        THEN list_contains(m.toks, x) ELSE list_has_any(m.toks, [x, '#' || x, '@' || x]) END))
        = len(p.terms)
)
SELECT p.phrase_id, p.phrase, count(DISTINCT h.id) AS posts
FROM phrases p LEFT JOIN hits h USING (phrase_id) GROUP BY p.phrase_id, p.phrase""")

INGEST_FUNNEL_SQL = _posts(f"""
SELECT 'messages' AS stage, count(*) AS count FROM feed_messages
UNION ALL SELECT 'not_json', count(*) FROM classified WHERE NOT ok
UNION ALL SELECT 'control', count(*) FROM decoded WHERE id = 0
UNION ALL SELECT 'posts', count(DISTINCT id) FROM decoded WHERE id <> 0
UNION ALL SELECT 'keyword_pass', count(DISTINCT id) FROM decoded WHERE id <> 0 AND {KEYWORD_MATCH}
UNION ALL SELECT 'location_pass', count(DISTINCT id) FROM decoded WHERE id <> 0 AND {LOCATION_MATCH}
UNION ALL SELECT 'published', count(DISTINCT id) FROM decoded
  WHERE id <> 0 AND {KEYWORD_MATCH} AND {LOCATION_MATCH}
UNION ALL SELECT 'box_pass', count(DISTINCT id) FROM decoded WHERE id <> 0
  AND CAST(lon AS DOUBLE) BETWEEN CAST(-161.75583 AS DOUBLE) AND CAST(-68.01197 AS DOUBLE)
  AND CAST(lat AS DOUBLE) BETWEEN CAST(19.50139 AS DOUBLE) AND CAST(64.85694 AS DOUBLE)""")

INGEST_LATENCY_STATS_SQL = _posts("""
, lat AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
         epoch_ms(received_at) - epoch_ms(created_ts) AS latency_ms
  FROM decoded WHERE id <> 0 AND created_ts IS NOT NULL
), ranked AS (
  SELECT day, latency_ms, row_number() OVER (PARTITION BY day ORDER BY latency_ms) AS k,
         count(*) OVER (PARTITION BY day) AS n FROM lat
)
SELECT day, max(n) AS messages,
       min(latency_ms) FILTER (WHERE k = (50 * n + 99) // 100) AS p50_ms,
       min(latency_ms) FILTER (WHERE k = (95 * n + 99) // 100) AS p95_ms,
       max(latency_ms) AS max_ms
FROM ranked GROUP BY day""")

POSTS_TABLE_MERGE_SQL = _posts("""
SELECT id, text, lang, user_id, user_name, screen_name, location, followers, lon, lat, created_at,
       msg_id AS last_msg_id
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, msg_id DESC) AS r
      FROM decoded WHERE id <> 0) WHERE r = 1""")

_LATE = """
SELECT msg_id, id, epoch_ms(received_at) - epoch_ms(created_ts) AS delay_ms
FROM decoded WHERE id <> 0 AND created_ts IS NOT NULL
  AND epoch_ms(received_at) - epoch_ms(created_ts) > 600000"""
STREAM_LATE_QUARANTINE_SQL = _posts(_LATE)

STREAM_USER_PROFILE_UPSERT_SQL = (
    f"WITH {DECODED_POSTS_CTE}{_PROFILE_CTE}\n"
    "SELECT user_id, user_name, screen_name, location, followers, last_seen FROM profile")

STREAM_HASHTAG_WINDOWS_SQL = _posts(f"""
, tagged AS (
  SELECT id, received_at, unnest({_hashtags('text')}) AS tag FROM decoded WHERE id <> 0
), win AS (
  SELECT id, tag, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', received_at))
                  - INTERVAL 15 MINUTE * k AS window_start
  FROM tagged, range(4) AS r(k)
)
SELECT window_start, tag AS hashtag, count(DISTINCT id) AS posts FROM win GROUP BY ALL""")

STREAM_KEYWORD_WINDOWS_SQL = _posts(f"""
SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', received_at)) AS window_start,
       count(DISTINCT id) AS posts,
       count(DISTINCT id) FILTER (WHERE {LOCATION_MATCH}) AS usa_posts
FROM decoded WHERE id <> 0 AND {KEYWORD_MATCH} GROUP BY ALL""")

STREAM_USER_SESSIONS_SQL = _posts("""
, seq AS (
  SELECT user_id, received_at, msg_id, id,
         CASE WHEN lag(received_at) OVER w IS NULL
                OR epoch_ms(received_at) - epoch_ms(lag(received_at) OVER w) >= 1800000
              THEN 1 ELSE 0 END AS starts
  FROM decoded WHERE id <> 0 AND user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY received_at, msg_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY received_at, msg_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM seq
)
SELECT user_id, min(received_at) AS session_start,
       max(received_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS messages, count(DISTINCT id) AS posts
FROM numbered GROUP BY user_id, s""")

AUTHOR_MENTION_PAIRS_SQL = f"""WITH {DECODED_POSTS_CTE}{_PROFILE_CTE},
said AS (
  SELECT DISTINCT user_id AS src, id, substr(t, 2) AS name
  FROM (SELECT user_id, id, unnest(list_distinct(list_filter(toks, lambda x: starts_with(x, '@'))))
               AS t
        FROM decoded WHERE id <> 0 AND user_id IS NOT NULL)
)
SELECT s.src AS user_id, p.user_id AS mentioned_id, count(DISTINCT s.id) AS posts
FROM said s JOIN profile p ON lower(p.screen_name) = s.name
WHERE p.user_id <> s.src GROUP BY s.src, p.user_id"""

PUBLISHED_POSTS_PER_LANGUAGE_SQL = _posts(f"""
SELECT lang, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS users
FROM decoded WHERE id <> 0 AND {KEYWORD_MATCH} AND {LOCATION_MATCH} GROUP BY lang""")

FEED_TO_TOPIC_SQL = _posts(f"""
SELECT msg_id, printf('%016X', id) AS key_hex, {LINE_OF_POST} AS value
FROM decoded WHERE id <> 0 AND {KEYWORD_MATCH} AND {LOCATION_MATCH}""")

TRACKED_USA_POSTS_SQL = _posts(f"""
SELECT msg_id, f[1] AS id, f[2] AS language, f[3] AS state, f[4] AS country,
       CASE WHEN regexp_matches(f[5], '{_INT}') THEN TRY_CAST(f[5] AS INTEGER) END AS followers
FROM (SELECT msg_id, string_split({LINE_OF_POST}, ',') AS f
      FROM decoded WHERE id <> 0 AND {KEYWORD_MATCH} AND {LOCATION_MATCH})""")

FEED_READ_SQL = "SELECT msg_id, received_at, source_file, value FROM feed_messages"

# --- topic records and producer callbacks -----------------------------------

MESSAGE_DECODE_SQL = f"""
SELECT {_key_to_id('key')} AS post_id, decode(value) AS value, topic, "partition", "offset",
       "timestamp"
FROM topic_records"""

_LINE_RECORDS = r"""
line_records AS (
  SELECT "partition", "offset", decode(value) AS value FROM topic_records
  WHERE NOT regexp_matches(decode(value), '^[ \t\n\x0B\f\r]*\{')
)"""

LINE_DECODE_POSITIONAL_SQL = f"""WITH {_LINE_RECORDS}
SELECT "partition", "offset", f[1] AS id, f[2] AS language, f[3] AS state, f[4] AS country,
       CASE WHEN regexp_matches(f[5], '{_INT}') THEN TRY_CAST(f[5] AS INTEGER) END AS followers
FROM (SELECT "partition", "offset", string_split(value, ',') AS f FROM line_records)"""

LINE_DECODE_LOSSLESS_SQL = f"""WITH {_LINE_RECORDS}
SELECT * FROM (
  SELECT "partition", "offset",
    CASE WHEN regexp_matches(regexp_extract(value, '{_LOSSLESS}', 1), '{_INT}')
         THEN TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 1) AS BIGINT) END AS id,
    nullif(regexp_extract(value, '{_LOSSLESS}', 2), 'null') AS lang,
    nullif(regexp_extract(value, '{_LOSSLESS}', 3), 'null') AS location,
    CASE WHEN regexp_matches(regexp_extract(value, '{_LOSSLESS}', 4), '{_INT}')
         THEN TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 4) AS INTEGER) END AS followers
  FROM line_records WHERE regexp_matches(value, '{_LOSSLESS}'))
WHERE id IS NOT NULL"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT topic, "partition", "offset", {_key_to_id('any_value(key)')} AS post_id, count(*) AS reads
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) >= 2"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records))
WHERE nxt > "offset" + 1"""

LATE_RECORD_REPORT_SQL = """
SELECT topic, "partition", "offset", "timestamp", epoch_ms(prior_max) - epoch_ms("timestamp") AS lag_ms
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records))
WHERE epoch_ms(prior_max) - epoch_ms("timestamp") > 60000"""

TOPIC_VALUE_FORMATS_SQL = f"""WITH {TOPIC_POSTS_CTE}
SELECT "partition", CASE WHEN is_json THEN 'json' ELSE 'line' END AS format, count(*) AS records,
       count(*) FILTER (WHERE parsed_ok AND id IS NOT NULL AND lang IS NOT NULL
                        AND location IS NOT NULL) AS decodable
FROM topic_decoded GROUP BY ALL"""

DELIVERY_REPORT_SQL = """
SELECT topic, "partition", error, count(*) AS sends, min("offset") AS min_offset,
       max("offset") AS max_offset, count(*) FILTER (WHERE acked_at IS NULL) AS unacked
FROM delivery_acks GROUP BY topic, "partition", error"""

DELIVERY_RECONCILE_SQL = f"""
WITH acked AS (
  SELECT topic, "partition", "offset", send_id, post_id FROM delivery_acks
  WHERE "partition" IS NOT NULL AND "offset" IS NOT NULL
), present AS (
  SELECT topic, "partition", "offset", {_key_to_id('any_value(key)')} AS key_id
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT coalesce(a.topic, p.topic) AS topic, coalesce(a."partition", p."partition") AS "partition",
       coalesce(a."offset", p."offset") AS "offset", a.send_id, a.post_id,
       CASE WHEN a.send_id IS NULL THEN 'unacked_record'
            WHEN p.topic IS NULL THEN 'missing_in_topic'
            WHEN p.key_id IS NOT DISTINCT FROM a.post_id THEN 'matched'
            ELSE 'key_mismatch' END AS status
FROM acked a FULL OUTER JOIN present p
  ON a.topic = p.topic AND a."partition" = p."partition" AND a."offset" = p."offset" """

HOURLY_SEND_ERRORS_SQL = """
SELECT date_trunc('hour', timezone('UTC', sent_at)) AS hour, count(*) AS sends,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors,
       count(*) FILTER (WHERE error IS NULL AND acked_at IS NULL) AS no_callback,
       CAST(count(*) FILTER (WHERE error IS NOT NULL) AS DOUBLE) / count(*) AS error_rate
FROM delivery_acks GROUP BY ALL"""

_ARCHIVE_MS = f"CAST(regexp_extract(dir_name, '{_BATCH_DIR}', 1) AS BIGINT)"

DAILY_INGEST_VOLUME_SQL = f"""
WITH parts AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, 1 AS feed, 0 AS topic, 0 AS acked,
         0 AS archived FROM feed_messages
  UNION ALL
  SELECT CAST(timezone('UTC', ts) AS DATE), 0, 1, 0, 0
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM topic_records)
  UNION ALL
  SELECT CAST(timezone('UTC', acked_at) AS DATE), 0, 0, 1, 0 FROM delivery_acks
  WHERE acked_at IS NOT NULL
  UNION ALL
  SELECT CAST(make_timestamp({_ARCHIVE_MS} * 1000) AS DATE), 0, 0, 0, 1 FROM archive_lines
)
SELECT day, sum(feed) AS feed, sum(topic) AS topic, sum(acked) AS acked, sum(archived) AS archived
FROM parts GROUP BY day"""

CELLS_ENCODE_SQL = f"""WITH {TOPIC_POSTS_CTE}
SELECT "partition", "offset", row_key, 'twitter' AS family, q.qualifier,
       CASE q.qualifier WHEN 'id' THEN printf('%016X', id)
                        WHEN 'lang' THEN hex(encode(lang)) ELSE hex(encode(location)) END AS value_hex
FROM topic_posts, (VALUES ('id'), ('lang'), ('location')) AS q(qualifier)"""

TOPIC_KEYED_UPSERT_SQL = f"""WITH {TOPIC_POSTS_CTE}
SELECT row_key, id, lang, location FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY "partition" DESC, "offset" DESC) AS r
  FROM topic_posts) WHERE r = 1"""

KEYED_UPSERT_SQL = f"""WITH {TOPIC_POSTS_CTE}
SELECT row_key, id, lang, location, batch_id, "partition", "offset" FROM (
  SELECT *, CAST(strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS INTEGER) AS batch_id,
         row_number() OVER (PARTITION BY row_key ORDER BY
           CAST(strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS INTEGER) DESC,
           "partition" DESC, "offset" DESC) AS r
  FROM topic_posts) WHERE r = 1"""

STREAM_EVENT_TIME_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timezone('UTC', "timestamp")) + INTERVAL 1 MINUTE AS window_end,
       count(DISTINCT (topic, "partition", "offset")) AS records,
       count(DISTINCT {_key_to_id('key')}) AS posts
FROM topic_records GROUP BY ALL"""

STREAM_DEDUP_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", {_key_to_id('any_value(key)')} AS post_id,
       decode(any_value(value)) AS value
FROM topic_records GROUP BY topic, "partition", "offset" """

STREAM_SEND_ERROR_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, timezone('UTC', sent_at)) AS window_start, count(*) AS sends,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors,
       count(*) FILTER (WHERE error IS NULL AND acked_at IS NULL) AS no_callback
FROM delivery_acks GROUP BY ALL"""

_BATCH_MS = '(epoch_ms("timestamp") // 5000 + 1) * 5000'

TOPIC_TO_ARCHIVE_SQL = f"""
SELECT {_BATCH_MS} AS batch_ms, unnest(string_split(decode(value), chr(10))) AS value
FROM topic_records"""

TOPIC_BATCH_MONITOR_SQL = f"""
SELECT {_BATCH_MS} AS batch_ms, count(*) AS records, CAST(count(DISTINCT "partition") AS INTEGER)
       AS partitions
FROM topic_records GROUP BY ALL"""

STREAM_FAN_OUT_SQL = f"""
SELECT {_BATCH_MS} AS batch_ms, count(*) AS records,
       CAST(count(DISTINCT "partition") AS INTEGER) AS partitions,
       count(*) + sum(length(decode(value)) - length(replace(decode(value), chr(10), ''))) AS archived
FROM topic_records GROUP BY ALL"""

# --- keyed cells -------------------------------------------------------------

KEYED_TABLE_SCAN_SQL = f"""WITH {KEYED_ROWS_CTE}
SELECT row_key, family, qualifier, hex(value) AS value_hex, version FROM newest"""

CELLS_DECODE_SQL = f"""WITH {KEYED_ROWS_CTE}
SELECT row_key, CAST(id_wide AS BIGINT) AS id, lang, location FROM keyed_rows"""

CELL_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier, version, hex(value) AS value_hex,
       CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC)
            AS INTEGER) AS age,
       CAST(count(*) OVER (PARTITION BY row_key, family, qualifier) AS INTEGER) AS versions
FROM keyed_cells"""

ID_LOCATION_VARIANTS_SQL = f"""WITH {KEYED_ROWS_CTE}
SELECT CAST(id_wide AS BIGINT) AS id, count(*) AS row_keys,
       coalesce(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))),
                []) AS locations
FROM keyed_rows WHERE id_wide IS NOT NULL GROUP BY id_wide HAVING count(*) >= 2"""

KEYED_TABLE_SQL_REPORT_SQL = f"""WITH {KEYED_ROWS_CTE}
SELECT id, lang, location, row_keys, CAST(NULL AS VARCHAR) AS text,
       CAST(NULL AS VARCHAR) AS created_at, CAST(NULL AS FLOAT) AS lon, CAST(NULL AS FLOAT) AS lat
FROM (SELECT CAST(id_wide AS BIGINT) AS id, lang, location,
             row_number() OVER (PARTITION BY id_wide ORDER BY row_key) AS r,
             count(*) OVER (PARTITION BY id_wide) AS row_keys
      FROM keyed_rows WHERE id_wide IS NOT NULL) WHERE r = 1"""

# --- archive lines -------------------------------------------------------------

ARCHIVE_SCAN_SQL = f"""
SELECT dir_name, part_file, line_no, {_ARCHIVE_MS} AS batch_ms, value FROM archive_lines"""

ARCHIVE_BATCH_COUNTS_SQL = f"""
SELECT {_ARCHIVE_MS} AS batch_ms, count(*) AS lines,
       CAST(count(DISTINCT dir_name || chr(0) || part_file) AS INTEGER) AS files
FROM archive_lines GROUP BY ALL"""

ARCHIVE_COMPACTION_SQL = f"""
SELECT {_ARCHIVE_MS} AS batch_ms,
       CAST(row_number() OVER (PARTITION BY {_ARCHIVE_MS} ORDER BY dir_name, part_file, line_no)
            AS INTEGER) AS line_no,
       value
FROM archive_lines"""

LINE_TOKENIZE_SQL = """
SELECT dir_name, part_file, line_no, CAST(unnest(range(0, len(toks))) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM (SELECT dir_name, part_file, line_no,
             list_filter(string_split(value, ','), lambda t: t <> '') AS toks FROM archive_lines)
WHERE len(toks) > 0"""

ARCHIVE_SQL_REPORT_SQL = f"""
SELECT dir_name, part_file, line_no, f[1] AS id, f[2] AS language, f[3] AS state, f[4] AS country,
       CASE WHEN regexp_matches(f[5], '{_INT}') THEN TRY_CAST(f[5] AS INTEGER) END AS followers
FROM (SELECT *, string_split(value, ',') AS f FROM archive_lines)"""

LINE_SHAPE_REPORT_SQL = f"""
SELECT CAST(len(string_split(value, ',')) AS INTEGER) AS fields, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(string_split(value, ',')[5], '{_INT}')
                        AND TRY_CAST(string_split(value, ',')[5] AS INTEGER) IS NOT NULL)
         AS positional_ok,
       count(*) FILTER (WHERE regexp_matches(value, '{_LOSSLESS}')
         AND regexp_matches(regexp_extract(value, '{_LOSSLESS}', 1), '{_INT}')
         AND TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 1) AS BIGINT) IS NOT NULL
         AND regexp_matches(regexp_extract(value, '{_LOSSLESS}', 4), '{_INT}')
         AND TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 4) AS INTEGER) IS NOT NULL) AS lossless_ok
FROM archive_lines GROUP BY ALL"""

ARCHIVE_TO_KEYED_BACKFILL_SQL = f"""
SELECT DISTINCT 'rowkey.' || id || '.' || lang || '.' || location || '.' AS row_key, id, lang, location
FROM (
  SELECT CASE WHEN regexp_matches(regexp_extract(value, '{_LOSSLESS}', 1), '{_INT}')
              THEN TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 1) AS BIGINT) END AS id,
         nullif(regexp_extract(value, '{_LOSSLESS}', 2), 'null') AS lang,
         nullif(regexp_extract(value, '{_LOSSLESS}', 3), 'null') AS location
  FROM archive_lines WHERE regexp_matches(value, '{_LOSSLESS}'))
WHERE id IS NOT NULL AND lang IS NOT NULL AND location IS NOT NULL"""

_MENDED = rf"""
mended AS (
  SELECT dir_name, part_file, min(line_no) AS line_no, CAST(count(*) AS INTEGER) AS lines, list(line_no) AS line_nos,
         string_agg(value, chr(10) ORDER BY line_no) AS value
  FROM (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY dir_name, part_file ORDER BY line_no) AS record
        FROM (SELECT *, regexp_matches(value, '^(\{{|-?[0-9]+,)') AS starts FROM archive_lines))
  WHERE record > 0 GROUP BY dir_name, part_file, record
),
mended_json AS (
  SELECT *, starts_with(value, '{{') AS is_json,
         CASE WHEN starts_with(value, '{{') AND regexp_matches(value, '\}}[ \t\n\r]*$') AND json_valid(value) THEN value END AS jv
  FROM mended
),
mended_posts AS (
  SELECT * FROM (
    SELECT dir_name, part_file, line_no, lines, line_nos,
      CASE WHEN is_json THEN CASE WHEN jv IS NOT NULL THEN coalesce(CAST(json_extract_string(jv, '$.id') AS BIGINT), 0) END
           WHEN regexp_matches(value, '{_LOSSLESS}') AND regexp_matches(regexp_extract(value, '{_LOSSLESS}', 1), '{_INT}')
           THEN TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 1) AS BIGINT) END AS id,
      CASE WHEN is_json THEN json_extract_string(jv, '$.lang')
           ELSE nullif(regexp_extract(value, '{_LOSSLESS}', 2), 'null') END AS lang,
      CASE WHEN is_json THEN json_extract_string(jv, '$.user.location')
           ELSE nullif(regexp_extract(value, '{_LOSSLESS}', 3), 'null') END AS location,
      CASE WHEN is_json THEN CASE WHEN json_type(jv, '$.user') = 'OBJECT'
             THEN coalesce(CAST(json_extract_string(jv, '$.user.followers_count') AS INTEGER), 0) END
           WHEN regexp_matches(regexp_extract(value, '{_LOSSLESS}', 4), '{_INT}')
           THEN TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 4) AS INTEGER) END AS followers
    FROM mended_json) WHERE id IS NOT NULL
)"""

ARCHIVE_MEND_RECORDS_SQL = f"""WITH {_MENDED}
SELECT dir_name, part_file, line_no, lines, id, lang, location, followers FROM mended_posts"""

DELETED_POSTS_PURGE_SQL = f"""WITH {DECODED_POSTS_CTE}, {_MENDED},
notices AS (
  SELECT CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) AS id, count(*) AS notices,
         min(received_at) AS first_notice
  FROM (SELECT received_at, CASE WHEN ok THEN value END AS value FROM classified)
  WHERE json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
  GROUP BY 1 HAVING id <> 0
)
SELECT id, notices, first_notice,
       CAST(coalesce((SELECT sum(lines) FROM mended_posts m WHERE m.id = n.id), 0) AS BIGINT) AS lines_removed,
       (SELECT count(DISTINCT row_key) FROM keyed_cells c
        WHERE starts_with(c.row_key, 'rowkey.' || n.id || '.')) AS rows_removed
FROM notices n"""

# Ids that each store holds.
_STORES = f"""
{DECODED_POSTS_CTE}, {TOPIC_POSTS_CTE}, {KEYED_ROWS_CTE},
in_topic_value AS (SELECT DISTINCT id FROM topic_decoded WHERE parsed_ok AND id IS NOT NULL),
archived AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(value, '{_LOSSLESS}', 1) AS BIGINT) AS id FROM archive_lines
  WHERE regexp_matches(value, '{_LOSSLESS}') AND regexp_matches(regexp_extract(value, '{_LOSSLESS}', 1), '{_INT}')
)"""

POST_LINEAGE_AUDIT_SQL = f"""WITH {_STORES},
flagged AS (
  SELECT *, id IN (SELECT id FROM decoded) AS in_feed, id IN (SELECT post_id FROM delivery_acks) AS in_sends,
         id IN (SELECT id FROM in_topic_value) AS in_topic,
         id IN (SELECT id FROM archived WHERE id IS NOT NULL) AS in_archive,
         id IN (SELECT CAST(id_wide AS BIGINT) FROM keyed_rows WHERE id_wide IS NOT NULL) AS in_keyed,
         id IN (SELECT id FROM decoded WHERE {LOCATION_MATCH}) AS expected
  FROM (SELECT id FROM decoded UNION SELECT post_id FROM delivery_acks UNION SELECT id FROM in_topic_value
        UNION SELECT id FROM archived UNION SELECT CAST(id_wide AS BIGINT) FROM keyed_rows)
  WHERE id <> 0
)
SELECT *, CASE WHEN NOT expected THEN NULL WHEN NOT in_sends THEN 'sends' WHEN NOT in_topic THEN 'topic'
               WHEN NOT in_archive THEN 'archive' WHEN NOT in_keyed THEN 'keyed' END AS lost_at
FROM flagged"""

LOST_SEND_REPLAY_SQL = f"""WITH {_STORES}
SELECT id AS post_id, msg_id, {LINE_OF_POST} AS value
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, msg_id) AS r
      FROM decoded WHERE {LOCATION_MATCH} AND id <> 0
        AND id IN (SELECT post_id FROM delivery_acks)
        AND id NOT IN (SELECT id FROM in_topic_value)
        AND id NOT IN (SELECT k FROM (SELECT {_key_to_id('key')} AS k FROM topic_records) WHERE k IS NOT NULL))
WHERE r = 1"""

STREAM_TOPIC_DEDUP_ARCHIVE_SQL = f"""
SELECT {_BATCH_MS} AS batch_ms, replace(replace(decode(value), chr(13), ' '), chr(10), ' ') AS value
FROM (SELECT "timestamp", value, row_number() OVER (PARTITION BY topic, "partition", "offset") AS r FROM topic_records)
WHERE r = 1"""

LIVE_INGEST_SERVICE_SQL = _posts(f"""
SELECT 'rowkey.' || id || '.' || lang || '.' || place || '.' AS row_key, id, lang, place AS location, count(*) AS messages
FROM (SELECT id, nullif(lang, 'null') AS lang,
             nullif(replace(replace(location, chr(13), ' '), chr(10), ' '), 'null') AS place
      FROM decoded WHERE id <> 0 AND {KEYWORD_MATCH} AND {LOCATION_MATCH})
WHERE lang IS NOT NULL AND place IS NOT NULL GROUP BY ALL""")

KEYED_TABLE_SHARED_LOAD_SQL = f"""WITH {KEYED_ROWS_CTE},
written AS (
  SELECT *, 'topic' AS source FROM ({TOPIC_KEYED_UPSERT_SQL})
  UNION ALL SELECT *, 'archive' FROM ({ARCHIVE_TO_KEYED_BACKFILL_SQL})
)
SELECT row_key, CASE WHEN w THEN new_id ELSE id END AS id, CASE WHEN w THEN new_lang ELSE lang END AS lang,
       CASE WHEN w THEN new_location ELSE location END AS location,
       list_filter([CASE WHEN archive THEN 'archive' END, CASE WHEN stored THEN 'stored' END, CASE WHEN topic THEN 'topic' END],
                   lambda s: s IS NOT NULL) AS sources
FROM (
  SELECT coalesce(k.row_key, w.row_key) AS row_key, k.row_key IS NOT NULL AS stored, w.row_key IS NOT NULL AS w,
         coalesce(w.archive, false) AS archive, coalesce(w.topic, false) AS topic,
         CAST(k.id_wide AS BIGINT) AS id, k.lang, k.location, w.id AS new_id, w.lang AS new_lang, w.location AS new_location
  FROM keyed_rows k FULL OUTER JOIN (
    SELECT row_key, any_value(id) AS id, any_value(lang) AS lang, any_value(location) AS location,
           bool_or(source = 'archive') AS archive, bool_or(source = 'topic') AS topic
    FROM written GROUP BY row_key) w ON k.row_key = w.row_key)"""


KEYED_TABLE_REPLAY_REPORT_SQL = f"""WITH {TOPIC_POSTS_CTE},
won AS ({KEYED_UPSERT_SQL}),
written AS (
  SELECT CAST(strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS INTEGER) AS batch_id, count(DISTINCT row_key) AS written
  FROM topic_posts GROUP BY 1)
SELECT batch_id, written, (SELECT count(*) FROM won WHERE won.batch_id = w.batch_id) AS winners, CAST(0 AS BIGINT) AS changed
FROM written w"""

_ROW_KEY = r"(?s)^rowkey\.(0|-?[1-9][0-9]*)\.([^.]*)\.(.*)\.$"

KEYED_TABLE_REPAIR_SQL = f"""WITH {KEYED_ROWS_CTE},
cells AS (
  SELECT row_key, max(value) FILTER (WHERE qualifier = 'id') AS c_id, max(value) FILTER (WHERE qualifier = 'lang') AS c_lang,
         max(value) FILTER (WHERE qualifier = 'location') AS c_location
  FROM newest WHERE family = 'twitter' GROUP BY row_key
), keyed AS (
  SELECT *, TRY_CAST(regexp_extract(row_key, '{_ROW_KEY}', 1) AS BIGINT) AS id, regexp_extract(row_key, '{_ROW_KEY}', 2) AS lang,
         regexp_extract(row_key, '{_ROW_KEY}', 3) AS location
  FROM cells WHERE regexp_matches(row_key, '{_ROW_KEY}')
)
SELECT * FROM (
  SELECT row_key,
    list_filter([CASE WHEN c_id IS NULL THEN 'id' END, CASE WHEN c_lang IS NULL THEN 'lang' END,
                 CASE WHEN c_location IS NULL THEN 'location' END], lambda q: q IS NOT NULL) AS missing,
    list_filter([CASE WHEN hex(c_id) <> printf('%016X', id) THEN 'id' END, CASE WHEN c_lang <> encode(lang) THEN 'lang' END,
                 CASE WHEN c_location <> encode(location) THEN 'location' END], lambda q: q IS NOT NULL) AS damaged,
    id, lang, location
  FROM keyed WHERE id IS NOT NULL)
WHERE len(missing) > 0 OR len(damaged) > 0"""

TRACKED_SHARE_BY_STATE_SQL = _posts(f"""
, places AS (
  SELECT *, list_filter(list_transform(string_split(location, ','),
      lambda p: regexp_replace(lower(p), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')),
      lambda p: map_contains(MAP {STATES_BY_NAME}, p)) AS named
  FROM firsts WHERE {LOCATION_MATCH}
), flagged AS (SELECT *, MAP {STATES_BY_NAME}[named[len(named)]] AS state, {KEYWORD_MATCH} AS is_tracked FROM places)
SELECT state, count(*) AS posts, count(*) FILTER (WHERE is_tracked) AS tracked,
       count(DISTINCT user_id) FILTER (WHERE is_tracked) AS authors,
       CAST(count(*) FILTER (WHERE is_tracked) AS DOUBLE) / count(*) AS share
FROM flagged GROUP BY state""")

DAILY_SUMMARY_UPKEEP_SQL = _posts(f"""
, facts AS (
  SELECT CAST(timezone('UTC', created_ts) AS DATE) AS day, CAST(timezone('UTC', received_at) AS DATE) AS load, id, user_id,
         {KEYWORD_MATCH} AS is_tracked
  FROM decoded WHERE id <> 0 AND created_ts IS NOT NULL
), loads AS (SELECT DISTINCT day, load FROM facts),
states AS (
  SELECT l.day, l.load, count(DISTINCT f.id) AS posts, count(DISTINCT f.id) FILTER (WHERE f.is_tracked) AS tracked,
         count(DISTINCT f.user_id) AS authors
  FROM loads l JOIN facts f ON f.day = l.day AND f.load <= l.load GROUP BY l.day, l.load
), steps AS (
  SELECT *, lag((posts, tracked, authors)) OVER (PARTITION BY day ORDER BY load) IS DISTINCT FROM (posts, tracked, authors) AS revised
  FROM states)
SELECT day, max(posts) AS posts, max(tracked) AS tracked, max(authors) AS authors, count(*) FILTER (WHERE revised) AS revisions
FROM steps GROUP BY day""")


def oracle_queries() -> dict[str, str]:
    """Reference SQL by report name."""
    return {
        "json_decode": JSON_DECODE_SQL,
        "stream_feed_decode": JSON_DECODE_SQL,
        "feed_quarantine": FEED_QUARANTINE_SQL,
        "keyword_filter": KEYWORD_FILTER_SQL,
        "location_filter": LOCATION_FILTER_SQL,
        "bbox_filter": BBOX_FILTER_SQL,
        "line_encode": LINE_ENCODE_SQL,
        "row_key": ROW_KEY_SQL,
        "first_per_id": FIRST_PER_ID_SQL,
        "result_preview": RESULT_PREVIEW_SQL,
        "posts_per_language": POSTS_PER_LANGUAGE_SQL,
        "location_counts": LOCATION_COUNTS_SQL,
        "latest_user_profile": LATEST_USER_PROFILE_SQL,
        "top_users_by_posts": TOP_USERS_BY_POSTS_SQL,
        "user_location_history": USER_LOCATION_HISTORY_SQL,
        "hashtag_counts": HASHTAG_COUNTS_SQL,
        "hashtag_daily_counts": HASHTAG_DAILY_COUNTS_SQL,
        "posts_per_box": POSTS_PER_BOX_SQL,
        "geo_grid_counts": GEO_GRID_COUNTS_SQL,
        "duplicate_texts": DUPLICATE_TEXTS_SQL,
        "phrase_match_counts": PHRASE_MATCH_COUNTS_SQL,
        "ingest_funnel": INGEST_FUNNEL_SQL,
        "ingest_latency_stats": INGEST_LATENCY_STATS_SQL,
        "posts_table_merge": POSTS_TABLE_MERGE_SQL,
        "stream_late_quarantine": STREAM_LATE_QUARANTINE_SQL,
        "stream_user_profile_upsert": STREAM_USER_PROFILE_UPSERT_SQL,
        "stream_hashtag_windows": STREAM_HASHTAG_WINDOWS_SQL,
        "stream_keyword_windows": STREAM_KEYWORD_WINDOWS_SQL,
        "stream_user_sessions": STREAM_USER_SESSIONS_SQL,
        "feed_to_topic": FEED_TO_TOPIC_SQL,
        "author_mention_pairs": AUTHOR_MENTION_PAIRS_SQL,
        "published_posts_per_language": PUBLISHED_POSTS_PER_LANGUAGE_SQL,
        "tracked_usa_posts": TRACKED_USA_POSTS_SQL,
        "feed_read": FEED_READ_SQL,
        "message_decode": MESSAGE_DECODE_SQL,
        "line_decode_positional": LINE_DECODE_POSITIONAL_SQL,
        "line_decode_lossless": LINE_DECODE_LOSSLESS_SQL,
        "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
        "topic_offset_gaps": TOPIC_OFFSET_GAPS_SQL,
        "late_record_report": LATE_RECORD_REPORT_SQL,
        "topic_value_formats": TOPIC_VALUE_FORMATS_SQL,
        "delivery_report": DELIVERY_REPORT_SQL,
        "delivery_reconcile": DELIVERY_RECONCILE_SQL,
        "hourly_send_errors": HOURLY_SEND_ERRORS_SQL,
        "daily_ingest_volume": DAILY_INGEST_VOLUME_SQL,
        "cells_encode": CELLS_ENCODE_SQL,
        "topic_keyed_upsert": TOPIC_KEYED_UPSERT_SQL,
        "keyed_upsert": KEYED_UPSERT_SQL,
        "stream_event_time_counts": STREAM_EVENT_TIME_COUNTS_SQL,
        "stream_dedup_records": STREAM_DEDUP_RECORDS_SQL,
        "stream_send_error_windows": STREAM_SEND_ERROR_WINDOWS_SQL,
        "topic_to_archive": TOPIC_TO_ARCHIVE_SQL,
        "topic_batch_monitor": TOPIC_BATCH_MONITOR_SQL,
        "stream_fan_out": STREAM_FAN_OUT_SQL,
        "keyed_table_scan": KEYED_TABLE_SCAN_SQL,
        "keyed_table_compaction": KEYED_TABLE_SCAN_SQL,
        "cells_decode": CELLS_DECODE_SQL,
        "cell_version_history": CELL_VERSION_HISTORY_SQL,
        "id_location_variants": ID_LOCATION_VARIANTS_SQL,
        "keyed_table_sql_report": KEYED_TABLE_SQL_REPORT_SQL,
        "archive_scan": ARCHIVE_SCAN_SQL,
        "archive_batch_counts": ARCHIVE_BATCH_COUNTS_SQL,
        "archive_compaction": ARCHIVE_COMPACTION_SQL,
        "line_tokenize": LINE_TOKENIZE_SQL,
        "line_shape_report": LINE_SHAPE_REPORT_SQL,
        "archive_to_keyed_backfill": ARCHIVE_TO_KEYED_BACKFILL_SQL,
        "keyed_table_replay_report": KEYED_TABLE_REPLAY_REPORT_SQL,
        "keyed_table_repair": KEYED_TABLE_REPAIR_SQL,
        "tracked_share_by_state": TRACKED_SHARE_BY_STATE_SQL,
        "daily_summary_upkeep": DAILY_SUMMARY_UPKEEP_SQL,
        "hashtag_associations": HASHTAG_ASSOCIATIONS_SQL,
        "trending_hashtags": TRENDING_HASHTAGS_SQL,
        "author_retention": AUTHOR_RETENTION_SQL,
        "archive_mend_records": ARCHIVE_MEND_RECORDS_SQL,
        "deleted_posts_purge": DELETED_POSTS_PURGE_SQL,
        "post_lineage_audit": POST_LINEAGE_AUDIT_SQL,
        "lost_send_replay": LOST_SEND_REPLAY_SQL,
        "stream_topic_dedup_archive": STREAM_TOPIC_DEDUP_ARCHIVE_SQL,
        "live_ingest_service": LIVE_INGEST_SERVICE_SQL,
        "keyed_table_shared_load": KEYED_TABLE_SHARED_LOAD_SQL,
    }
