"""Reference SQL (DuckDB dialect) stating what the review jobs return.

The tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with
the Spark jobs.  They are written independently of the Spark code: the
UTF-8 repair below works on the hex text of each body, so DuckDB (which
refuses invalid UTF-8) decodes bodies exactly as the jobs do.
"""

# -- UTF-8 repair in plain SQL ------------------------------------------------
# hex(body) is split into "XX," byte units.  Each unit run is classified as a
# well-formed UTF-8 sequence (Unicode Table 3-7), a maximal ill-formed prefix
# of one (one U+FFFD), or a single stray byte (one U+FFFD).
_C = "[89AB][0-9A-F],"  # continuation byte 80..BF
_WELL_FORMED = "|".join(
    [
        "[0-7][0-9A-F],",
        "(?:C[2-9A-F]|D[0-9A-F])," + _C,
        "E0,[AB][0-9A-F]," + _C,
        "E[1-9A-CEF]," + _C + _C,
        "ED,[89][0-9A-F]," + _C,
        "F0,(?:9[0-9A-F]|[AB][0-9A-F])," + _C + _C,
        "F[1-3]," + _C + _C + _C,
        "F4,8[0-9A-F]," + _C + _C,
    ]
)
_TRUNCATED = "|".join(
    [
        "F0,(?:9[0-9A-F]|[AB][0-9A-F])," + _C,
        "F[1-3]," + _C + _C,
        "F4,8[0-9A-F]," + _C,
        "E0,[AB][0-9A-F],",
        "E[1-9A-CEF]," + _C,
        "ED,[89][0-9A-F],",
        "F0,(?:9[0-9A-F]|[AB][0-9A-F]),",
        "F[1-3]," + _C,
        "F4,8[0-9A-F],",
    ]
)
_UNIT = f"((?:{_WELL_FORMED}))|((?:{_TRUNCATED}|[0-9A-F]{{2}},))"


def utf8_repair(blob_expr: str) -> str:
    """SQL expression: ``blob_expr`` decoded as UTF-8 with U+FFFD repairs."""
    units = f"regexp_replace(hex({blob_expr}), '([0-9A-F]{{2}})', '\\1,', 'g')"
    marked = f"regexp_replace({units}, '{_UNIT}', '\\1#\\2|', 'g')"
    repaired = f"replace(regexp_replace({marked}, '#[0-9A-F,]+\\|', 'EF,BF,BD,', 'g'), '#|', '')"
    return f"decode(unhex(replace({repaired}, ',', '')))"


# -- shared steps ----------------------------------------------------------------
# lines: decoded body and its tab fields after trailing tabs are removed.
# reviews: lines with four fields whose first is a signed ASCII number.
PARSED_REVIEWS_CTE = f"""
lines AS (
    SELECT event_seq, arrival_ts, body, {utf8_repair("body")} AS value
    FROM review_lines
),
fielded AS (
    SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM lines
),
classified AS (
    SELECT *,
           CASE WHEN len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                THEN try_cast(f[1] AS BIGINT) END AS ts_ms,
           CASE WHEN len(f) <> 4 THEN 'arity'
                WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL
                THEN 'time' END AS reason
    FROM fielded
),
reviews AS (
    SELECT event_seq, arrival_ts, ts_ms,
           ts_ms - ts_ms % 3600000 AS timestamp_hour,
           f[2] AS stars, f[3] AS reviewer, f[4] AS business
    FROM classified WHERE reason IS NULL
)"""

_STAR_COUNTS = """
    count(*) FILTER (WHERE stars = '1.0') AS one_star_count,
    count(*) FILTER (WHERE stars = '2.0') AS two_star_count,
    count(*) FILTER (WHERE stars = '3.0') AS three_star_count,
    count(*) FILTER (WHERE stars = '4.0') AS four_star_count,
    count(*) FILTER (WHERE stars = '5.0') AS five_star_count"""

RATINGS_CTE = f"""{PARSED_REVIEWS_CTE},
ratings AS (
    SELECT business, timestamp_hour,{_STAR_COUNTS}
    FROM reviews GROUP BY business, timestamp_hour
)"""

_LEADERBOARD_ORDER = "five_star_count DESC, business, timestamp_hour"


def _label(col: str) -> str:
    return f"strftime(make_timestamp(CAST({col} AS BIGINT) * 1000), '%m-%d %H:%M:00')"


# -- per-job statements --------------------------------------------------------------

DECODED_BODIES_SQL = f"WITH {PARSED_REVIEWS_CTE} SELECT event_seq, value FROM lines"

FOUR_FIELD_LINES_SQL = f"WITH {PARSED_REVIEWS_CTE} SELECT event_seq, value FROM fielded WHERE len(f) = 4"

SPLIT_FIELDS_SQL = f"WITH {PARSED_REVIEWS_CTE} SELECT event_seq, f AS fields FROM fielded"

HOUR_BUCKETS_SQL = f"""WITH {PARSED_REVIEWS_CTE},
firsts AS (SELECT event_seq, split_part(value, chr(9), 1) AS t FROM lines)
SELECT event_seq, CAST(t AS BIGINT) AS ts_ms, CAST(t AS BIGINT) - CAST(t AS BIGINT) % 3600000 AS timestamp_hour
FROM firsts WHERE regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL"""

PARSED_REVIEWS_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT event_seq, timestamp_hour, stars, reviewer, business FROM reviews"""

HOUR_LABELS_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT DISTINCT timestamp_hour, {_label("timestamp_hour")} AS timestamphour FROM reviews"""

QUARANTINED_LINES_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT event_seq, arrival_ts, body, reason FROM classified WHERE reason IS NOT NULL"""

PARSE_OUTCOMES_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT date_trunc('hour', timezone('UTC', arrival_ts)) AS arrival_hour,
       count(*) AS raw_lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'arity') AS rejected_arity,
       count(*) FILTER (WHERE reason = 'time') AS rejected_time,
       count(*) FILTER (WHERE reason IS NULL AND f[2] NOT IN ('1.0', '2.0', '3.0', '4.0', '5.0')) AS uncounted_stars
FROM classified GROUP BY 1"""

LATE_ARRIVALS_SQL = f"""WITH {PARSED_REVIEWS_CTE},
timed AS (SELECT *, epoch_us(arrival_ts) // 1000 AS arrival_ms FROM reviews)
SELECT timestamp_hour,
       count(*) AS reviews,
       count(*) FILTER (WHERE arrival_ms > timestamp_hour + 3600000 + 36000000) AS late_reviews,
       count(*) FILTER (WHERE ts_ms > arrival_ms) AS future_reviews,
       max(arrival_ms - ts_ms) AS max_delay_ms
FROM timed GROUP BY timestamp_hour"""

STAR_COUNTS_SQL = f"WITH {RATINGS_CTE} SELECT * FROM ratings"

TOP_FIVE_STAR_SQL = f"WITH {RATINGS_CTE} SELECT * FROM ratings ORDER BY {_LEADERBOARD_ORDER} LIMIT 3"

DASHBOARD_SQL = f"""WITH {RATINGS_CTE}
SELECT {_label("timestamp_hour")} AS timestamphour, business,
       one_star_count, two_star_count, three_star_count, four_star_count, five_star_count
FROM ratings ORDER BY {_LEADERBOARD_ORDER} LIMIT 10"""

LEADERBOARD_LINES_SQL = f"""WITH {RATINGS_CTE},
top AS (SELECT * FROM ratings ORDER BY {_LEADERBOARD_ORDER} LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY {_LEADERBOARD_ORDER}) AS BIGINT) AS rank,
       '(' || business || ',' || timestamp_hour || ',' || one_star_count || ',' || two_star_count || ','
           || three_star_count || ',' || four_star_count || ',' || five_star_count || ')' AS line
FROM top"""

BUSIEST_BUSINESS_SERIES_SQL = f"""WITH {RATINGS_CTE},
busiest AS (SELECT business FROM reviews GROUP BY business ORDER BY count(*) DESC, business LIMIT 1)
SELECT * FROM ratings WHERE business = (SELECT business FROM busiest) ORDER BY timestamp_hour"""

EXACT_REVIEWERS_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT business, count(DISTINCT reviewer) AS unique_reviewers FROM reviews GROUP BY business"""


# -- arrival-time buckets (UTC whatever the session zone) --------------------------
def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


ARCHIVE_PARTITIONS_SQL = f"""
SELECT strftime({_utc("arrival_ts")}, '%Y-%m-%d') AS dt, strftime({_utc("arrival_ts")}, '%H%M') AS hhmm,
       count(*) AS lines, CAST(sum(octet_length(body) + 1) AS BIGINT) AS bytes
FROM review_lines GROUP BY 1, 2"""

ROLLED_CHUNKS_SQL = f"""
WITH sized AS (
    SELECT strftime({_utc("arrival_ts")}, '%Y-%m-%d') AS dt, strftime({_utc("arrival_ts")}, '%H%M') AS hhmm,
           event_seq, octet_length(body) + 1 AS size
    FROM review_lines
),
placed AS (
    SELECT *, coalesce(sum(size) OVER (PARTITION BY dt, hhmm ORDER BY event_seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM sized
)
SELECT dt, hhmm, CAST(before // 10240 AS BIGINT) AS chunk, count(*) AS lines, CAST(sum(size) AS BIGINT) AS bytes
FROM placed GROUP BY 1, 2, 3"""

# -- envelopes ----------------------------------------------------------------------
ENVELOPE_ELEMENTS_CTE = """
posts AS (
    SELECT post_id, received_ts, payload FROM review_posts
    WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
),
elements AS (
    SELECT post_id, received_ts, pos, json_extract(payload, '$[' || pos || ']') AS element
    FROM (SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos FROM posts)
),
envelope_events AS (
    SELECT post_id, received_ts, CAST(pos AS BIGINT) AS pos,
           json_extract_string(element, '$.headers."content-type"') AS content_type,
           json_extract_string(element, '$.body') AS body
    FROM elements
)"""

ENVELOPE_EVENTS_SQL = f"WITH {ENVELOPE_ELEMENTS_CTE} SELECT post_id, pos, content_type, body FROM envelope_events"

COLLECTOR_PARTITIONS_SQL = f"""WITH {ENVELOPE_ELEMENTS_CTE}
SELECT strftime({_utc("received_ts")}, '%Y-%m-%d') AS dt, strftime({_utc("received_ts")}, '%H%M') AS hhmm,
       count(*) AS lines, CAST(sum(strlen(coalesce(body, '')) + 1) AS BIGINT) AS bytes
FROM envelope_events GROUP BY 1, 2"""


def _parsed_text_cte(source: str, value: str) -> str:
    """Reviews parsed from a text column ``value`` of relation ``source``."""
    return f"""
t_fielded AS (SELECT *, string_split(rtrim({value}, chr(9)), chr(9)) AS f FROM {source}),
t_reviews AS (
    SELECT *, CAST(f[1] AS BIGINT) AS ts_ms,
           CAST(f[1] AS BIGINT) - CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
           f[2] AS stars, f[3] AS reviewer, f[4] AS business
    FROM t_fielded
    WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
)"""


POSTS_STAR_COUNTS_SQL = f"""WITH {ENVELOPE_ELEMENTS_CTE},
bodies AS (SELECT body FROM envelope_events WHERE body IS NOT NULL),
{_parsed_text_cte("bodies", "body")}
SELECT business, timestamp_hour,{_STAR_COUNTS}
FROM t_reviews GROUP BY business, timestamp_hour"""

PROJECTED_SOURCE_SQL = "SELECT stars, user_id, business_id FROM review_source"

STARS_TEXT_SQL = "SELECT review_id, CAST(stars AS VARCHAR) AS stars_text FROM review_source"

# A CSV field holding the empty string reads back as NULL.
SOURCE_ROWS_SQL = """SELECT nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id,
       nullif(business_id, '') AS business_id, stars, useful, funny, cool,
       nullif(text, '') AS text, nullif(review_date, '') AS review_date
FROM review_source"""

# -- text lines: a line ends at CR, LF or CRLF ------------------------------------------
TEXT_LINES_CTE = f"""{PARSED_REVIEWS_CTE},
split_bodies AS (
    SELECT event_seq, arrival_ts, string_split_regex(value || chr(10), '\\r\\n|\\r|\\n') AS parts FROM lines
),
text_lines AS (
    SELECT event_seq, arrival_ts, unnest(list_slice(parts, 1, len(parts) - 1)) AS line FROM split_bodies
)"""

TEXT_LINES_SQL = f"WITH {TEXT_LINES_CTE} SELECT line AS value FROM text_lines"

ARCHIVE_BACKFILL_SQL = f"""WITH {TEXT_LINES_CTE},
{_parsed_text_cte("text_lines", "line")}
SELECT business, timestamp_hour,{_STAR_COUNTS}
FROM t_reviews GROUP BY business, timestamp_hour"""

LAST_DATE_STAR_COUNTS_SQL = f"""WITH {TEXT_LINES_CTE},
last_day AS (
    SELECT * FROM text_lines
    WHERE CAST({_utc("arrival_ts")} AS DATE) = (SELECT max(CAST({_utc("arrival_ts")} AS DATE)) FROM review_lines)
),
{_parsed_text_cte("last_day", "line")}
SELECT business, timestamp_hour,{_STAR_COUNTS}
FROM t_reviews GROUP BY business, timestamp_hour"""

LAST_DATE_DASHBOARD_SQL = f"""WITH {TEXT_LINES_CTE},
last_day AS (
    SELECT * FROM text_lines
    WHERE CAST({_utc("arrival_ts")} AS DATE) = (SELECT max(CAST({_utc("arrival_ts")} AS DATE)) FROM review_lines)
),
{_parsed_text_cte("last_day", "line")},
ratings AS (SELECT business, timestamp_hour,{_STAR_COUNTS} FROM t_reviews GROUP BY business, timestamp_hour)
SELECT {_label("timestamp_hour")} AS timestamphour, business,
       one_star_count, two_star_count, three_star_count, four_star_count, five_star_count
FROM ratings ORDER BY {_LEADERBOARD_ORDER} LIMIT 10"""

PUBLISHABLE_BODIES_SQL = """
SELECT decode(body) AS value FROM review_lines
WHERE try(decode(body)) IS NOT NULL AND NOT contains(decode(body), chr(13))"""

EVENT_ROWS_SQL = "SELECT event_seq, arrival_ts, body FROM review_lines"

FANOUT_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT 'archive' AS sink, count(*) AS rows FROM review_lines
UNION ALL SELECT 'analytics', count(*) FROM reviews"""

# One line per value; a value's trailing carriage return reads as part of its line end.
DICTIONARY_LINES_SQL = """
SELECT 'business' AS dictionary, idx, regexp_replace(value, '\\r$', '') AS value FROM business_names
UNION ALL
SELECT 'reviewer', idx, regexp_replace(value, '\\r$', '') FROM reviewer_ids"""

# -- per-date batches -------------------------------------------------------------------
_BATCHES_CTE = f"""{PARSED_REVIEWS_CTE},
dates AS (SELECT DISTINCT CAST({_utc("arrival_ts")} AS DATE) AS d FROM review_lines),
batches AS (SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS BIGINT) AS batch_id FROM dates),
per_batch AS (
    SELECT b.batch_id, business, timestamp_hour,{_STAR_COUNTS}
    FROM reviews r JOIN batches b ON CAST({_utc("r.arrival_ts")} AS DATE) = b.d
    GROUP BY 1, 2, 3
),
snapshots AS (
    SELECT n.batch_id, p.business, p.timestamp_hour,
           CAST(sum(one_star_count) AS BIGINT) AS one_star_count, CAST(sum(two_star_count) AS BIGINT) AS two_star_count,
           CAST(sum(three_star_count) AS BIGINT) AS three_star_count,
           CAST(sum(four_star_count) AS BIGINT) AS four_star_count,
           CAST(sum(five_star_count) AS BIGINT) AS five_star_count
    FROM per_batch p JOIN batches n ON p.batch_id <= n.batch_id
    GROUP BY 1, 2, 3
)"""

SNAPSHOTS_SQL = f"WITH {_BATCHES_CTE} SELECT * FROM snapshots"

FIVE_STAR_BOARDS_SQL = f"""WITH {_BATCHES_CTE},
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY {_LEADERBOARD_ORDER}) AS BIGINT) AS rank
    FROM snapshots
)
SELECT batch_id, rank, business, timestamp_hour,
       one_star_count, two_star_count, three_star_count, four_star_count, five_star_count
FROM ranked WHERE rank <= 3"""

STATE_UPSERT_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT business, timestamp_hour,{_STAR_COUNTS}, max(arrival_ts) AS last_seen
FROM reviews GROUP BY business, timestamp_hour"""

# -- idle expiry on 8-second arrival slices, row by row ---------------------------------
_CLOCKED_CTE = f"""{PARSED_REVIEWS_CTE},
clocked AS (SELECT *, (epoch_us(arrival_ts) // 1000) // 8000 * 8000 AS clock FROM reviews),
last_clock AS (SELECT max((epoch_us(arrival_ts) // 1000) // 8000 * 8000) AS l FROM review_lines)"""


def _runs(rows: str, at: str, extra_part: str = "") -> str:
    """Live runs of each key in ``rows`` at clock expression ``at``."""
    part = f"{extra_part}business, timestamp_hour"
    return f"""
    SELECT *, sum(brk) OVER (PARTITION BY {part} ORDER BY clock ROWS UNBOUNDED PRECEDING) AS run
    FROM (
        SELECT *, CASE WHEN lag(clock) OVER (PARTITION BY {part} ORDER BY clock) IS NULL
                         OR clock - lag(clock) OVER (PARTITION BY {part} ORDER BY clock) > 36000000
                       THEN 1 ELSE 0 END AS brk
        FROM {rows}
    )"""


IDLE_STAR_COUNTS_SQL = f"""WITH {_CLOCKED_CTE},
runs AS ({_runs("clocked", "l")}),
current AS (
    SELECT * FROM runs r
    WHERE run = (SELECT max(run) FROM runs q WHERE q.business = r.business AND q.timestamp_hour = r.timestamp_hour)
)
SELECT business, timestamp_hour,{_STAR_COUNTS}
FROM current GROUP BY business, timestamp_hour
HAVING (SELECT l FROM last_clock) - max(clock) <= 36000000"""

WINDOW_LATEST_SQL = f"""WITH {_CLOCKED_CTE},
clocks AS (SELECT l - 16000 AS c FROM last_clock UNION ALL SELECT l - 8000 FROM last_clock
           UNION ALL SELECT l FROM last_clock),
upto AS (SELECT r.*, k.c FROM clocked r JOIN clocks k ON r.clock <= k.c),
runs AS ({_runs("upto", "c", "c, ")}),
last_runs AS (
    SELECT c, business, timestamp_hour, max(run) AS run FROM runs GROUP BY 1, 2, 3
),
snaps AS (
    SELECT r.c, r.business, r.timestamp_hour,{_STAR_COUNTS}
    FROM runs r JOIN last_runs m USING (c, business, timestamp_hour)
    WHERE r.run = m.run
    GROUP BY 1, 2, 3 HAVING r.c - max(r.clock) <= 36000000
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY business, timestamp_hour ORDER BY c DESC) AS k FROM snaps
)
SELECT (SELECT l FROM last_clock) + 8000 AS window_end, business, timestamp_hour,
       one_star_count, two_star_count, three_star_count, four_star_count, five_star_count
FROM latest WHERE k = 1"""


# -- daily views ---------------------------------------------------------------------
_DAILY_CTE = f"""{RATINGS_CTE},
daily AS (SELECT *, CAST(to_timestamp(floor(timestamp_hour / 86400000) * 86400) AT TIME ZONE 'UTC' AS DATE)
                    AS event_date FROM ratings)"""

DAILY_FIVE_STAR_BOARD_SQL = f"""WITH {_DAILY_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY {_LEADERBOARD_ORDER}) AS BIGINT) AS rank
           FROM daily)
SELECT event_date, rank, business, timestamp_hour,
       one_star_count, two_star_count, three_star_count, four_star_count, five_star_count
FROM ranked WHERE rank <= 3"""

DAILY_RATING_SUMMARY_SQL = f"""WITH {_DAILY_CTE},
sums AS (
    SELECT business, event_date,
           CAST(sum(one_star_count) AS BIGINT) AS one_star_count, CAST(sum(two_star_count) AS BIGINT) AS two_star_count,
           CAST(sum(three_star_count) AS BIGINT) AS three_star_count,
           CAST(sum(four_star_count) AS BIGINT) AS four_star_count,
           CAST(sum(five_star_count) AS BIGINT) AS five_star_count
    FROM daily GROUP BY business, event_date
)
SELECT *, one_star_count + two_star_count + three_star_count + four_star_count + five_star_count AS counted_reviews,
       CASE WHEN one_star_count + two_star_count + three_star_count + four_star_count + five_star_count > 0
            THEN CAST(one_star_count + 2 * two_star_count + 3 * three_star_count + 4 * four_star_count
                      + 5 * five_star_count AS DOUBLE)
                 / CAST(one_star_count + two_star_count + three_star_count + four_star_count + five_star_count AS DOUBLE)
       END AS mean_stars
FROM sums"""


# -- the review dump through the wire format, for a fixed send time ---------------------
def source_lines_sql(ts_ms: int) -> str:
    """Wire lines of every source review stamped with ``ts_ms``."""
    return f"""
SELECT review_id,
       '{ts_ms}' || chr(9) || coalesce(CAST(stars AS VARCHAR), '') || chr(9) || coalesce(user_id, '')
           || chr(9) || coalesce(business_id, '') AS value
FROM review_source"""


def source_replay_star_counts_sql(ts_ms: int) -> str:
    """Star counts of the whole dump replayed through the wire format at ``ts_ms``."""
    return f"""WITH wire AS ({source_lines_sql(ts_ms)}),
{_parsed_text_cte("wire", "value")}
SELECT business, timestamp_hour,{_STAR_COUNTS}
FROM t_reviews GROUP BY business, timestamp_hour"""

HOURLY_STAR_MIX_SQL = f"""WITH {PARSED_REVIEWS_CTE},
counts AS (
    SELECT business, CAST(((timestamp_hour // 3600000) % 24 + 24) % 24 AS BIGINT) AS hour_of_day,{_STAR_COUNTS},
           count(*) FILTER (WHERE stars IN ('1.0', '2.0', '3.0', '4.0', '5.0')) AS counted
    FROM reviews GROUP BY ALL
)
SELECT business, hour_of_day, counted, one_star_count / nullif(counted, 0), two_star_count / nullif(counted, 0),
       three_star_count / nullif(counted, 0), four_star_count / nullif(counted, 0), five_star_count / nullif(counted, 0)
FROM counts"""

ONE_VOTE_RATINGS_SQL = f"""WITH {PARSED_REVIEWS_CTE},
votes AS (
    SELECT business, stars FROM reviews
    QUALIFY row_number() OVER (PARTITION BY business, reviewer ORDER BY ts_ms DESC, event_seq DESC) = 1
)
SELECT business, count(*) AS reviewers,{_STAR_COUNTS},
       avg(try_cast(stars AS DOUBLE)) FILTER (WHERE stars IN ('1.0', '2.0', '3.0', '4.0', '5.0')) AS mean_stars
FROM votes GROUP BY business"""

RATING_EXPIRY_SQL = f"""WITH {_CLOCKED_CTE},
gaps AS (
    SELECT *, coalesce(clock - lag(clock) OVER (PARTITION BY business, timestamp_hour ORDER BY clock), 0) AS idle
    FROM clocked
),
restarts AS (
    SELECT business, timestamp_hour, max(clock) FILTER (WHERE idle > 36000000) AS restart FROM gaps GROUP BY ALL
)
SELECT business, timestamp_hour, count(*) AS reviews, 1 + count(*) FILTER (WHERE idle > 36000000) AS runs,
       count(*) FILTER (WHERE clock < restart) AS lost_reviews, max(idle) AS longest_idle_ms
FROM gaps JOIN restarts USING (business, timestamp_hour) GROUP BY business, timestamp_hour"""

LANDED_EVENTS_SQL = f"""WITH {ENVELOPE_ELEMENTS_CTE}
SELECT post_id, pos, received_ts AS arrival_ts, coalesce(body, '') AS body FROM envelope_events"""

FEEDER_DELIVERY_SQL = f"""WITH {ENVELOPE_ELEMENTS_CTE},
sent AS (
    SELECT f[2] AS stars, f[3] AS reviewer, f[4] AS business
    FROM (SELECT string_split(rtrim(body, chr(9)), chr(9)) AS f FROM envelope_events) WHERE len(f) = 4
),
source AS (
    SELECT coalesce(CAST(stars AS VARCHAR), 'nan') AS stars, user_id AS reviewer, business_id AS business
    FROM review_source
),
counts AS (
    SELECT business, 1 AS source_reviews,
           CAST((stars, reviewer, business) IN (SELECT (stars, reviewer, business) FROM sent) AS INT) AS delivered,
           0 AS events, 0 AS unknown_events
    FROM source
    UNION ALL
    SELECT business, 0, 0, 1,
           CAST((stars, reviewer, business) NOT IN (SELECT (stars, reviewer, business) FROM source) AS INT)
    FROM sent
)
SELECT business, CAST(sum(source_reviews) AS BIGINT), CAST(sum(delivered) AS BIGINT), CAST(sum(events) AS BIGINT),
       CAST(sum(unknown_events) AS BIGINT)
FROM counts GROUP BY business"""

SERVED_RATINGS_SQL = f"""WITH {PARSED_REVIEWS_CTE},
cut AS (SELECT date_trunc('day', max({_utc("arrival_ts")})) AS start FROM review_lines),
counted AS (
    SELECT DISTINCT ON (event_seq) business, timestamp_hour, stars FROM reviews, cut WHERE {_utc("arrival_ts")} < start
    UNION ALL
    SELECT business, timestamp_hour, stars FROM reviews, cut WHERE {_utc("arrival_ts")} >= start
)
SELECT business, timestamp_hour,{_STAR_COUNTS} FROM counted GROUP BY business, timestamp_hour"""

REVIEW_HISTORY_SQL = f"""WITH {PARSED_REVIEWS_CTE},
history AS (
    SELECT DISTINCT event_seq, CAST({_utc("arrival_ts")} AS DATE) AS load_date,
           timestamp_hour // 86400000 - CASE WHEN timestamp_hour % 86400000 < 0 THEN 1 ELSE 0 END AS event_day
    FROM reviews
)
SELECT load_date, event_day, count(*) AS reviews FROM history GROUP BY load_date, event_day"""
