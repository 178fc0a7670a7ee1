"""Reference SQL (DuckDB) for the batch queries, as an independent statement of their rules.

Each constant is a complete DuckDB query over the raw tables registered as
views named ``incident_lines``, ``incident_messages`` and
``offense_code_lines``.  The SQL restates the rules directly rather than
mirroring the Spark plans: export lines are split by brute force, piece by
piece, from the definition "a comma followed by an even number of double
quotes", dates are checked against a calendar written out in SQL, and
message values are classified with DuckDB's own JSON functions.  Tests run
both and compare.
"""

from __future__ import annotations

# -- Export lines ---------------------------------------------------------------

# Split every line of a table at commas followed by an even number of quotes.
_SPLIT_LINES = """
{name}_lines AS (
  SELECT row_number() OVER () AS line_no, * FROM {table}
),
{name}_pieces AS (
  SELECT line_no,
         unnest(string_split(line, ',')) AS piece,
         generate_subscripts(string_split(line, ','), 1) AS idx
  FROM {name}_lines
),
{name}_marked AS (
  SELECT line_no, idx, piece,
         coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
           PARTITION BY line_no ORDER BY idx ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS quotes_after
  FROM {name}_pieces
),
{name}_numbered AS (
  SELECT line_no, idx, piece,
         coalesce(sum(CASE WHEN quotes_after % 2 = 0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY line_no ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS field_no
  FROM {name}_marked
),
{name}_fields AS (
  SELECT line_no, list(field ORDER BY field_no) AS f
  FROM (SELECT line_no, field_no, string_agg(piece, ',' ORDER BY idx) AS field
        FROM {name}_numbered GROUP BY line_no, field_no)
  GROUP BY line_no
),
{name}_split AS (
  SELECT l.*, s.f, len(s.f) AS n_fields FROM {name}_lines l JOIN {name}_fields s USING (line_no)
)"""


def _split(table: str, name: str) -> str:
    return _SPLIT_LINES.format(table=table, name=name)


# Parse export lines: typed columns, and a reject reason (null when kept).
_CSV_PARSED = (
    _split("incident_lines", "csv")
    + """,
csv_dated AS (
  SELECT *,
         CASE WHEN n_fields >= 15
               AND regexp_full_match(f[3], '\\d{1,2}/\\d{1,2}/\\d{1,4} \\d{1,2}:\\d{1,2}:\\d{1,2} [AaPp][Mm]')
              THEN string_split(regexp_replace(f[3], '[ :]', '/', 'g'), '/') END AS p
  FROM csv_split
),
csv_parts AS (
  SELECT *, p[1]::INT AS mo, p[2]::INT AS da, p[3]::INT AS yr, p[4]::INT AS hr, p[5]::INT AS mi, p[6]::INT AS se,
         upper(p[7]) AS ampm
  FROM csv_dated
),
csv_checked AS (
  SELECT *,
         p IS NOT NULL AND hr BETWEEN 1 AND 12 AND mi < 60 AND se < 60 AND yr >= 1 AND mo BETWEEN 1 AND 12
         AND da BETWEEN 1 AND CASE WHEN mo IN (1, 3, 5, 7, 8, 10, 12) THEN 31
                                   WHEN mo IN (4, 6, 9, 11) THEN 30
                                   WHEN (yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0 THEN 29
                                   ELSE 28 END AS date_ok
  FROM csv_parts
),
csv_parsed AS (
  SELECT line_no, source_file, file_modified, line,
         CASE WHEN n_fields < 15 THEN 'too_few_fields' WHEN NOT date_ok THEN 'bad_date' END AS reason,
         f[1] AS id, f[2] AS case_number,
         CASE WHEN date_ok THEN make_timestamp(yr, mo, da, hr % 12 + CASE WHEN ampm = 'PM' THEN 12 ELSE 0 END, mi, se)
         END AS occurred_at,
         f[4] AS block, f[5] AS iucr, f[6] AS primary_type, f[7] AS description, f[8] AS location_description,
         coalesce(lower(f[9]) = 'true', false) AS arrest, coalesce(lower(f[10]) = 'true', false) AS domestic,
         f[11] AS beat, f[12] AS district, f[13] AS ward, f[14] AS community_area, f[15] AS fbi_code
  FROM csv_checked
),
csv_kept AS (SELECT * FROM csv_parsed WHERE reason IS NULL)"""
)

# The lookup map: field 0 to field 3 of every lookup line.
_CODES = (
    _split("offense_code_lines", "code")
    + """,
codes AS (SELECT f[1] AS iucr, f[4] AS index_code FROM code_split)"""
)

# -- Topic messages -------------------------------------------------------------

_KEYS = [
    "ID", "Case_Number", "Date", "Block", "IUCR", "Primary_Type", "Description", "Location_Description",
    "Arrest", "Domestic", "Beat", "District", "Ward", "Community_Area", "FBI_Code",
]
_TEXT_COLUMNS = [
    ("ID", "id"), ("Case_Number", "case_number"), ("Block", "block"), ("IUCR", "iucr"),
    ("Primary_Type", "primary_type"), ("Description", "description"),
    ("Location_Description", "location_description"), ("Beat", "beat"), ("District", "district"),
    ("Ward", "ward"), ("Community_Area", "community_area"), ("FBI_Code", "fbi_code"),
]
_KEY_LIST = ", ".join(f"'{k}'" for k in _KEYS)
_PATHS = ", ".join(f"'$.{k}'" for k in _KEYS)


def _kind(key: str) -> str:
    return f"json_type(s, '$.{key}')"


def _present(key: str) -> str:
    return f"coalesce({_kind(key)} <> 'NULL', false)"


def _flag(key: str) -> str:
    kind, text = _kind(key), f"(s->>'$.{key}')"
    return (
        f"CASE WHEN {kind} = 'BOOLEAN' THEN {text} = 'true' "
        f"WHEN {kind} = 'VARCHAR' AND {text} IN ('true', 'false') THEN {text} = 'true' "
        f"WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN {text}::HUGEINT <> 0 END"
    )


_DATE_TEXT = "(s->>'$.Date')"
_DATE_PARTS = f"string_split(regexp_replace({_DATE_TEXT}, '[- :]', '/', 'g'), '/')"

_MESSAGES_DECODED = f"""
msg_text AS (
  SELECT kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts, try(decode(msg_value)) AS raw
  FROM incident_messages
),
msg_json AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS json_text FROM msg_text
),
msg_shape AS (
  SELECT *, CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END AS s FROM msg_json
),
msg_object AS (
  SELECT * EXCLUDE (raw, json_text), s IS NOT NULL AS is_object FROM msg_shape
),
msg_values AS (
  SELECT *,
         CASE WHEN is_object THEN len(list_filter(json_keys(s), lambda k: k NOT IN ({_KEY_LIST}))) > 0 END AS unknown_key,
         CASE WHEN is_object THEN list_has_any(json_type(s, [{_PATHS}]), ['OBJECT', 'ARRAY']) END AS container,
         CASE WHEN is_object AND {_kind('Date')} = 'VARCHAR'
               AND regexp_full_match({_DATE_TEXT}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
              THEN {_DATE_PARTS} END AS dp,
         CASE WHEN is_object THEN {_flag('Arrest')} END AS arrest_value,
         CASE WHEN is_object THEN {_flag('Domestic')} END AS domestic_value
  FROM msg_object
),
msg_dates AS (
  SELECT *,
         CASE WHEN dp IS NOT NULL
               AND dp[2]::INT BETWEEN 1 AND 12 AND dp[4]::INT < 24 AND dp[5]::INT < 60 AND dp[6]::INT < 60
               AND dp[3]::INT BETWEEN 1 AND CASE WHEN dp[2]::INT IN (1, 3, 5, 7, 8, 10, 12) THEN 31
                                                 WHEN dp[2]::INT IN (4, 6, 9, 11) THEN 30
                                                 WHEN (dp[1]::INT % 4 = 0 AND dp[1]::INT % 100 <> 0)
                                                      OR dp[1]::INT % 400 = 0 THEN 29
                                                 ELSE 28 END
              THEN make_timestamp(dp[1]::INT, dp[2]::INT, dp[3]::INT, dp[4]::INT, dp[5]::INT, dp[6]::INT)
              WHEN is_object AND {_kind('Date')} IN ('BIGINT', 'UBIGINT') THEN epoch_ms(({_DATE_TEXT})::BIGINT)
         END AS occurred_at
  FROM msg_values
),
msg_decoded AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         CASE WHEN NOT is_object THEN 'malformed'
              WHEN unknown_key THEN 'unknown_field'
              WHEN container THEN 'bad_type'
              WHEN {_present('Date')} AND occurred_at IS NULL THEN 'bad_timestamp'
              WHEN ({_present('Arrest')} AND arrest_value IS NULL)
                   OR ({_present('Domestic')} AND domestic_value IS NULL) THEN 'bad_boolean'
              WHEN NOT ({_present('Date')} AND {_present('District')} AND {_present('Primary_Type')}
                        AND {_present('Arrest')} AND {_present('Domestic')}) THEN 'missing_field'
         END AS reason,
         {", ".join(f"CASE WHEN {_present(k)} THEN s->>'$.{k}' END AS {c}" for k, c in _TEXT_COLUMNS)},
         occurred_at, arrest_value AS arrest, domestic_value AS domestic
  FROM msg_dates
),
msg_ok AS (SELECT * FROM msg_decoded WHERE reason IS NULL)"""

_ENRICHED = f"""{_MESSAGES_DECODED},
{_CODES.strip()},
enriched AS (
  SELECT m.*, coalesce(c.index_code, 'N') AS index_code FROM msg_ok m LEFT JOIN codes c ON m.iucr = c.iucr
)"""

_COUNTERS = """count(*) AS total,
       count_if(arrest)::BIGINT AS arrests,
       count_if(domestic)::BIGINT AS domestics,
       count_if(index_code = 'I')::BIGINT AS index_offences,
       count_if(upper(primary_type) = 'NARCOTICS')::BIGINT AS narcotics"""


def _rate(part: str) -> str:
    return f"floor({part}::DOUBLE / total * 10000 + 0.5) / 100"


_RATES = (
    f"{_rate('arrests')} AS pct_arrests, {_rate('domestics')} AS pct_domestic, "
    f"{_rate('index_offences')} AS pct_index, {_rate('narcotics')} AS pct_narcotics"
)

# Seven windows per incident: starting at its UTC day and the six days before.
_WINDOWED = """windowed AS (
  SELECT *, date_trunc('day', occurred_at) - to_days(k::INT) AS window_start,
         date_trunc('day', occurred_at) - to_days(k::INT) + INTERVAL 7 DAY AS window_end
  FROM (SELECT *, unnest(range(7)) AS k FROM {source})
)"""

_WINDOW_LINE = """'[' || strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z') || ' : '
  || strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z') || '] ' || coalesce(district, 'null')
  || ' : CrimeCombine.CrimeFinal(totalCrimes=' || total::VARCHAR || ', percentageArrests=' || pct_arrests::VARCHAR
  || ', percentageDomestic=' || pct_domestic::VARCHAR || ', percentageFBI=' || pct_index::VARCHAR
  || ', percentageNarcotics=' || pct_narcotics::VARCHAR || ')'"""

_CLOCK = "(SELECT max(timezone('UTC', broker_ts)) FROM incident_messages)"

# -- Queries over export lines --------------------------------------------------------

INCIDENT_CSV_INGEST_SQL = f"""WITH {_CSV_PARSED}
SELECT source_file, id, case_number, occurred_at, block, iucr, primary_type, description, location_description,
       arrest, domestic, beat, district, ward, community_area, fbi_code
FROM csv_kept"""

CSV_REJECT_REASONS_SQL = f"""WITH {_CSV_PARSED}
SELECT source_file, line, reason FROM csv_parsed WHERE reason IS NOT NULL"""

FILE_INGEST_SUMMARY_SQL = f"""WITH {_CSV_PARSED}
SELECT source_file, max(timezone('UTC', file_modified)) AS file_modified, count(*) AS lines,
       count_if(reason IS NULL)::BIGINT AS kept, count_if(reason = 'too_few_fields')::BIGINT AS too_few_fields,
       count_if(reason = 'bad_date')::BIGINT AS bad_date
FROM csv_parsed GROUP BY source_file"""

HOURLY_COUNTS_SQL = f"""WITH {_CSV_PARSED}
SELECT hour(occurred_at)::INT AS hour, count(*) AS total FROM csv_kept GROUP BY 1"""

TOP_HOURS_SQL = f"""WITH {_CSV_PARSED},
hours AS (SELECT hour(occurred_at)::INT AS hour, count(*) AS total FROM csv_kept GROUP BY 1)
SELECT hour, total, row_number() OVER (ORDER BY total DESC, hour)::INT AS rank FROM hours"""

HOURLY_REPORT_SQL = f"""WITH {_CSV_PARSED},
hours AS (SELECT hour(occurred_at)::INT AS hour, count(*) AS total FROM csv_kept GROUP BY 1)
SELECT hour, total, 'Hour:' || hour::VARCHAR || ' Count:' || total::VARCHAR AS line FROM hours"""

SCHOOL_INCIDENTS_SQL = f"""WITH {_CSV_PARSED}
SELECT source_file, id, occurred_at, location_description FROM csv_kept
WHERE strpos(location_description, 'SCHOOL') > 0"""

SCHOOL_TYPE_LABELS_SQL = f"""WITH {_CSV_PARSED}
SELECT id, location_description,
       CASE WHEN strpos(location_description, 'PRIVATE') > 0 THEN 'PRIVATE' ELSE 'PUBLIC' END AS school_type
FROM csv_kept WHERE strpos(location_description, 'SCHOOL') > 0"""

SCHOOL_COUNTS_SQL = f"""WITH {_CSV_PARSED}
SELECT CASE WHEN strpos(location_description, 'PRIVATE') > 0 THEN 'PRIVATE' ELSE 'PUBLIC' END AS school_type,
       count(*) AS total
FROM csv_kept WHERE strpos(location_description, 'SCHOOL') > 0 GROUP BY 1"""

SCHOOL_REPORT_SQL = f"""WITH {_CSV_PARSED},
schools AS (
  SELECT CASE WHEN strpos(location_description, 'PRIVATE') > 0 THEN 'PRIVATE' ELSE 'PUBLIC' END AS school_type,
         count(*) AS total
  FROM csv_kept WHERE strpos(location_description, 'SCHOOL') > 0 GROUP BY 1
)
SELECT school_type, total, school_type || ': ' || total::VARCHAR AS line FROM schools"""

BATCH_CRIME_ANALYSIS_SQL = f"""WITH {_CSV_PARSED},
hours AS (SELECT hour(occurred_at)::INT AS hour, count(*) AS total FROM csv_kept GROUP BY 1),
schools AS (
  SELECT CASE WHEN strpos(location_description, 'PRIVATE') > 0 THEN 'PRIVATE' ELSE 'PUBLIC' END AS school_type,
         count(*) AS total
  FROM csv_kept WHERE strpos(location_description, 'SCHOOL') > 0 GROUP BY 1
)
SELECT 'hours' AS report, 'Hour:' || hour::VARCHAR || ' Count:' || total::VARCHAR AS line FROM hours
UNION ALL
SELECT 'schools' AS report, school_type || ': ' || total::VARCHAR AS line FROM schools"""

DISTRICT_WINDOW_STATS_SQL = f"""WITH {_CSV_PARSED},
{_CODES.strip()},
enriched AS (
  SELECT k.*, coalesce(c.index_code, 'N') AS index_code FROM csv_kept k LEFT JOIN codes c ON k.iucr = c.iucr
),
{_WINDOWED.format(source="enriched")},
counted AS (SELECT window_start, window_end, district, {_COUNTERS} FROM windowed GROUP BY 1, 2, 3)
SELECT window_start, window_end, district, total, {_RATES} FROM counted"""

# -- Queries over topic messages -------------------------------------------------------

INCIDENT_MESSAGE_DECODE_SQL = f"""WITH {_MESSAGES_DECODED}
SELECT kafka_partition, kafka_offset, broker_ts, id, case_number, occurred_at, block, iucr, primary_type,
       description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code
FROM msg_ok"""

MESSAGE_REJECT_REASONS_SQL = f"""WITH {_MESSAGES_DECODED}
SELECT kafka_partition, kafka_offset, broker_ts, reason FROM msg_decoded WHERE reason IS NOT NULL"""

HOURLY_COUNTS_FROM_MESSAGES_SQL = f"""WITH {_MESSAGES_DECODED}
SELECT hour(occurred_at)::INT AS hour, count(*) AS total FROM msg_ok GROUP BY 1"""

SCHOOL_COUNTS_FROM_MESSAGES_SQL = f"""WITH {_MESSAGES_DECODED}
SELECT CASE WHEN strpos(location_description, 'PRIVATE') > 0 THEN 'PRIVATE' ELSE 'PUBLIC' END AS school_type,
       count(*) AS total
FROM msg_ok WHERE strpos(location_description, 'SCHOOL') > 0 GROUP BY 1"""

FUTURE_DATED_MESSAGES_SQL = f"""WITH {_MESSAGES_DECODED}
SELECT kafka_partition, kafka_offset, id, occurred_at, broker_ts,
       floor((epoch_us(occurred_at) - epoch_us(broker_ts)) / 1000000)::BIGINT AS ahead_seconds
FROM msg_ok WHERE occurred_at > broker_ts + INTERVAL 1 DAY"""

REJECT_SUMMARY_SQL = f"""WITH {_CSV_PARSED}, {_MESSAGES_DECODED.strip()}
SELECT 'incident_lines' AS source, coalesce(reason, 'kept') AS reason, count(*) AS row_count FROM csv_parsed GROUP BY 2
UNION ALL
SELECT 'incident_messages' AS source, coalesce(reason, 'kept') AS reason, count(*) AS row_count FROM msg_decoded GROUP BY 2"""

OFFENSE_CODE_LOAD_SQL = f"""WITH {_CODES}
SELECT iucr, index_code FROM codes"""

ENRICH_INDEX_CODE_SQL = f"""WITH {_ENRICHED}
SELECT kafka_partition, kafka_offset, district, primary_type, arrest, domestic, index_code, occurred_at FROM enriched"""

UNMATCHED_OFFENSE_CODES_SQL = f"""WITH {_MESSAGES_DECODED},
{_CODES.strip()}
SELECT iucr, count(*) AS incidents FROM msg_ok m
WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.iucr = m.iucr) GROUP BY iucr"""

DISTRICT_COUNTS_SQL = f"""WITH {_ENRICHED}
SELECT district, {_COUNTERS} FROM enriched GROUP BY district"""

DISTRICT_RATES_SQL = f"""WITH {_ENRICHED},
counted AS (SELECT district, {_COUNTERS} FROM enriched GROUP BY district)
SELECT district, total, {_RATES} FROM counted"""

DAILY_DISTRICT_COUNTS_SQL = f"""WITH {_ENRICHED}
SELECT occurred_at::DATE AS day, district, {_COUNTERS} FROM enriched GROUP BY 1, 2"""

MERGE_DAILY_COUNTS_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")}
SELECT window_start, window_end, district, {_COUNTERS} FROM windowed GROUP BY 1, 2, 3"""

SLIDING_WINDOW_ASSIGNMENT_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")}
SELECT kafka_partition, kafka_offset, district, occurred_at, window_start, window_end FROM windowed"""

BATCH_DISTRICT_REPORT_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")},
counted AS (SELECT window_start, window_end, district, {_COUNTERS} FROM windowed GROUP BY 1, 2, 3)
SELECT window_start, window_end, district, total, {_RATES} FROM counted"""

FORMAT_WINDOW_REPORT_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")},
counted AS (SELECT window_start, window_end, district, {_COUNTERS} FROM windowed GROUP BY 1, 2, 3),
rated AS (SELECT window_start, window_end, district, total, {_RATES} FROM counted)
SELECT window_start, district, {_WINDOW_LINE} AS line FROM rated"""

DISTRICT_TREND_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")},
counted AS (SELECT window_start, window_end, district, {_COUNTERS} FROM windowed GROUP BY 1, 2, 3),
rated AS (SELECT window_start, window_end, district, total, {_RATES} FROM counted)
SELECT c.window_start, c.window_end, c.district, c.total, p.total AS previous_total,
       (round(c.pct_arrests * 100)::BIGINT - round(p.pct_arrests * 100)::BIGINT) / 100.0 AS change_arrests,
       (round(c.pct_domestic * 100)::BIGINT - round(p.pct_domestic * 100)::BIGINT) / 100.0 AS change_domestic,
       (round(c.pct_index * 100)::BIGINT - round(p.pct_index * 100)::BIGINT) / 100.0 AS change_index,
       (round(c.pct_narcotics * 100)::BIGINT - round(p.pct_narcotics * 100)::BIGINT) / 100.0 AS change_narcotics
FROM rated c LEFT JOIN rated p ON p.district = c.district AND p.window_start + INTERVAL 1 DAY = c.window_start"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {_MESSAGES_DECODED},
delays AS (SELECT district, epoch_us(broker_ts) - epoch_us(occurred_at) AS delay FROM msg_ok)
SELECT district,
       CASE WHEN delay < 0 THEN 'before_event'
            WHEN delay < 3600 * 1000000::BIGINT THEN 'within_hour'
            WHEN delay < 86400 * 1000000::BIGINT THEN 'within_day'
            WHEN delay < 7 * 86400 * 1000000::BIGINT THEN 'within_week'
            WHEN delay < 365 * 86400 * 1000000::BIGINT THEN 'within_year'
            ELSE 'later' END AS delay_band,
       count(*) AS incidents
FROM delays GROUP BY 1, 2"""

LATE_DROPPED_ASSIGNMENTS_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")}
SELECT kafka_partition, kafka_offset, district, occurred_at, broker_ts, window_start, window_end FROM windowed
WHERE broker_ts >= window_end + INTERVAL 365 DAY"""

# Final statistics of the streaming district job: timely arrivals, closed windows.
STREAM_DISTRICT_REPORT_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")},
counted AS (
  SELECT window_start, window_end, district, {_COUNTERS} FROM windowed
  WHERE broker_ts < window_end + INTERVAL 365 DAY GROUP BY 1, 2, 3
)
SELECT window_start, window_end, district, total, {_RATES} FROM counted WHERE window_end <= {_CLOCK}"""

# The upserted table after the whole topic: timely arrivals, open windows included.
DISTRICT_WINDOW_REPORT_UPSERT_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")},
counted AS (
  SELECT window_start, window_end, district, {_COUNTERS} FROM windowed
  WHERE broker_ts < window_end + INTERVAL 365 DAY GROUP BY 1, 2, 3
)
SELECT window_start, window_end, district, total, {_RATES} FROM counted"""

AS_OF_DISTRICT_STATS_SQL = f"""WITH {_ENRICHED},
arrived AS (SELECT * FROM enriched WHERE broker_ts <= {_CLOCK}),
{_WINDOWED.format(source="arrived")},
counted AS (
  SELECT window_start, window_end, district, {_COUNTERS} FROM windowed
  WHERE window_end <= {_CLOCK} AND {_CLOCK} < window_end + INTERVAL 365 DAY GROUP BY 1, 2, 3
)
SELECT window_start, window_end, district, total, {_RATES} FROM counted"""

# Every pane a window has emitted by the latest arrival, with running totals.
_PANES = f"""{_ENRICHED},
{_WINDOWED.format(source="enriched")},
timely AS (
  SELECT *, broker_ts >= window_end AS is_late,
         CASE WHEN broker_ts >= window_end THEN broker_ts ELSE window_end END AS pane_time
  FROM windowed WHERE broker_ts < window_end + INTERVAL 365 DAY
),
increments AS (
  SELECT window_start, window_end, district, is_late, pane_time, {_COUNTERS}
  FROM timely WHERE pane_time <= {_CLOCK} GROUP BY 1, 2, 3, 4, 5
),
running AS (
  SELECT window_start, window_end, district, pane_time,
         (row_number() OVER w - 1)::INT AS pane_index,
         CASE WHEN is_late THEN 'LATE' ELSE 'ON_TIME' END AS timing,
         sum(total) OVER w AS total, sum(arrests) OVER w AS arrests, sum(domestics) OVER w AS domestics,
         sum(index_offences) OVER w AS index_offences, sum(narcotics) OVER w AS narcotics
  FROM increments
  WINDOW w AS (PARTITION BY window_start, district ORDER BY pane_time, is_late
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
panes AS (
  SELECT window_start, window_end, district, pane_index, pane_time, timing, total::BIGINT AS total, {_RATES}
  FROM running
)"""

CLOSED_WINDOW_PANES_SQL = f"""WITH {_PANES}
SELECT * FROM panes"""

WINDOW_REPORT_PANE_LINES_SQL = f"""WITH {_PANES}
SELECT window_start, district, pane_index, strftime(window_start, '%Y-%m-%d') AS folder, {_WINDOW_LINE} AS line
FROM panes"""


LATEST_INCIDENT_VERSIONS_SQL = f"""WITH {_CSV_PARSED},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY file_modified DESC, line DESC) AS newest
  FROM csv_kept WHERE id <> ''
)
SELECT source_file, id, case_number, occurred_at, block, iucr, primary_type, description, location_description,
       arrest, domestic, beat, district, ward, community_area, fbi_code,
       timezone('UTC', file_modified) AS file_modified, versions
FROM ranked WHERE newest = 1"""

LATEST_MESSAGE_VERSIONS_SQL = f"""WITH {_MESSAGES_DECODED},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS messages,
         row_number() OVER (PARTITION BY id ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC) AS newest
  FROM msg_ok WHERE id IS NOT NULL
)
SELECT kafka_partition, kafka_offset, broker_ts, id, case_number, occurred_at, block, iucr, primary_type,
       description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, messages
FROM ranked WHERE newest = 1"""

INCIDENT_CORRECTIONS_SQL = f"""WITH {_MESSAGES_DECODED},
ordered AS (
  SELECT id, broker_ts, arrest, domestic,
         count(*) OVER w AS messages,
         first_value(broker_ts) OVER w AS first_broker_ts, last_value(broker_ts) OVER w AS last_broker_ts,
         first_value(arrest) OVER w AS first_arrest, last_value(arrest) OVER w AS last_arrest,
         first_value(domestic) OVER w AS first_domestic, last_value(domestic) OVER w AS last_domestic,
         count(DISTINCT arrest) OVER (PARTITION BY id) AS arrest_values,
         count(DISTINCT domestic) OVER (PARTITION BY id) AS domestic_values
  FROM msg_ok WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY broker_ts, kafka_partition, kafka_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT DISTINCT id, messages, first_broker_ts, last_broker_ts, first_arrest, last_arrest, first_domestic, last_domestic
FROM ordered WHERE arrest_values > 1 OR domestic_values > 1"""


# -- Reports that count each incident once ------------------------------------------------

_NEWEST_LINES = f"""{_CSV_PARSED},
newest AS (
  SELECT * FROM csv_kept QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_modified DESC, line DESC) = 1
)"""

YEAR_OVER_YEAR_REPORT_SQL = f"""WITH {_NEWEST_LINES},
last_day AS (SELECT max(occurred_at)::DATE AS d, (max(occurred_at)::DATE - INTERVAL 1 YEAR)::DATE AS e FROM newest),
periods AS (
  SELECT '7 days' AS period, d - 6 AS a, d AS b, e - 6 AS c, e FROM last_day
  UNION ALL SELECT '28 days', d - 27, d, e - 27, e FROM last_day
  UNION ALL SELECT 'year to date', date_trunc('year', d)::DATE, d, date_trunc('year', e)::DATE, e FROM last_day
),
counted AS (
  SELECT district, upper(primary_type) AS primary_type, period,
         count_if(occurred_at::DATE BETWEEN a AND b)::BIGINT AS incidents,
         count_if(occurred_at::DATE BETWEEN c AND e)::BIGINT AS year_earlier
  FROM newest CROSS JOIN periods GROUP BY ALL
)
SELECT *, CASE WHEN year_earlier > 0
               THEN floor((incidents - year_earlier)::DOUBLE / year_earlier * 10000 + 0.5) / 100 END AS pct_change
FROM counted WHERE incidents + year_earlier > 0"""

INCIDENT_HOTSPOTS_SQL = f"""WITH {_NEWEST_LINES},
places AS (
  SELECT s.f[16] AS x, s.f[17] AS y FROM newest JOIN csv_split s USING (line_no)
  WHERE regexp_full_match(s.f[16], '[0-9]{{1,9}}') AND regexp_full_match(s.f[17], '[0-9]{{1,9}}')
),
cells AS (SELECT x::BIGINT // 1000 AS cell_x, y::BIGINT // 1000 AS cell_y, count(*) AS incidents FROM places GROUP BY 1, 2),
stats AS (
  SELECT count(*) AS n, sum(incidents)::DOUBLE / count(*) AS m,
         sqrt((count(*) * sum(incidents::HUGEINT * incidents) - sum(incidents) * sum(incidents))::DOUBLE) / count(*) AS s
  FROM cells
),
around AS (
  SELECT a.cell_x, a.cell_y, any_value(a.incidents) AS incidents, sum(b.incidents)::DOUBLE AS total, count(*)::DOUBLE AS w
  FROM cells a JOIN cells b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
  GROUP BY 1, 2
),
scored AS (
  SELECT cell_x, cell_y, incidents, (total - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS score FROM around, stats
)
SELECT * FROM scored WHERE score >= 2.58"""

LATE_REPORT_FORECAST_SQL = f"""WITH {_CSV_PARSED},
oldest AS (
  SELECT district, date_trunc('month', occurred_at)::DATE AS month,
         datediff('month', occurred_at, timezone('UTC', file_modified)) AS delay
  FROM csv_kept QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_modified, line DESC) = 1
),
aged AS (
  SELECT *, datediff('month', month, (SELECT max(timezone('UTC', file_modified)) FROM incident_lines)) AS age
  FROM oldest WHERE delay BETWEEN 0 AND 12
),
factors AS (
  SELECT k, count_if(delay <= k + 1)::DOUBLE / nullif(count_if(delay <= k), 0) AS f
  FROM range(12) t(k) LEFT JOIN aged ON age > k GROUP BY k
),
recent AS (SELECT month, district, age, count(*) AS reported FROM aged WHERE age BETWEEN 0 AND 11 GROUP BY ALL)
SELECT month, district, reported,
       (SELECT CASE WHEN count(f) = count(*) THEN reported * product(f) END FROM factors WHERE k >= age) AS expected
FROM recent"""

TOPIC_BACKFILL_SQL = f"""WITH {_CSV_PARSED}
SELECT 'crimes' AS topic, id AS msg_key,
       json_object('ID', id, 'Case_Number', case_number, 'Date', strftime(occurred_at, '%Y-%m-%d %H:%M:%S'), 'Block', block,
                   'IUCR', iucr, 'Primary_Type', primary_type, 'Description', description, 'Location_Description', location_description,
                   'Arrest', arrest, 'Domestic', domestic, 'Beat', beat, 'District', district, 'Ward', ward,
                   'Community_Area', community_area, 'FBI_Code', fbi_code)::VARCHAR AS msg_value
FROM csv_kept"""

# -- Reports on messages ------------------------------------------------------------------


def _outliers(measure: str, counter: str) -> str:
    return f"""SELECT window_start, window_end, district, '{measure}' AS measure, total, {counter} AS part,
       sum({counter}) OVER city AS city_part, sum(total) OVER city AS city_total
  FROM counted WINDOW city AS (PARTITION BY window_start)"""


DISTRICT_RATE_OUTLIERS_SQL = f"""WITH {_ENRICHED},
{_WINDOWED.format(source="enriched")},
counted AS (SELECT window_start, window_end, district, {_COUNTERS} FROM windowed GROUP BY 1, 2, 3),
judged AS (
  {_outliers("arrests", "arrests")}
  UNION ALL {_outliers("domestic", "domestics")}
  UNION ALL {_outliers("index", "index_offences")}
  UNION ALL {_outliers("narcotics", "narcotics")}
),
scored AS (
  SELECT *, part::DOUBLE / total AS p, city_part::DOUBLE / city_total AS q,
         (p - q) / nullif(sqrt(q * (1 - q) / total), 0) AS score
  FROM judged
)
SELECT window_start, window_end, district, measure, total, floor(p * 10000 + 0.5) / 100 AS pct, floor(q * 10000 + 0.5) / 100 AS city_pct, score
FROM scored WHERE abs(score) > 3.09"""

ARREST_CLEARANCE_CURVE_SQL = f"""WITH {_MESSAGES_DECODED},
incidents AS (
  SELECT id, upper(arg_min(primary_type, (broker_ts, kafka_partition, kafka_offset))) AS primary_type,
         min(broker_ts) AS start, min(broker_ts) FILTER (arrest) AS cleared_at
  FROM msg_ok WHERE id IS NOT NULL GROUP BY id
),
lasting AS (
  SELECT primary_type, cleared_at,
         ((epoch_us(coalesce(cleared_at, {_CLOCK})) - epoch_us(start)) // 86400000000)::INT AS day
  FROM incidents
),
steps AS (
  SELECT a.primary_type, a.day, a.arrests, (SELECT count(*) FROM lasting b WHERE b.primary_type = a.primary_type AND b.day >= a.day) AS at_risk
  FROM (SELECT primary_type, day, count(cleared_at) AS arrests FROM lasting GROUP BY 1, 2) a WHERE arrests > 0
)
SELECT primary_type, day, at_risk, arrests,
       1 - product(1 - arrests::DOUBLE / at_risk) OVER (PARTITION BY primary_type ORDER BY day) AS cleared
FROM steps"""


def _clean(column: str) -> str:
    return f"nullif(regexp_replace({column}, '^[\\x09-\\x0D ]+|[\\x09-\\x0D ]+$', '', 'g'), '')"


def _unquoted(column: str) -> str:
    return f"CASE WHEN length({column}) > 1 AND {column}[1] = '\"' AND {column}[-1] = '\"' THEN replace({column}[2:-2], '\"\"', '\"') ELSE {column} END"


def _filled(text: str, length: int) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') AND length({text}) < {length} THEN lpad({text}, {length}, '0') ELSE {text} END"


def _master_columns(read) -> str:
    columns = {c: _clean(read(c)) for _, c in _TEXT_COLUMNS}
    columns["primary_type"] = f"upper({columns['primary_type']})"
    columns["district"], columns["iucr"] = _filled(columns["district"], 3), _filled(columns["iucr"], 4)
    return ", ".join(f"{text} AS {c}" for c, text in columns.items())


INCIDENT_MASTER_SQL = f"""WITH {_CSV_PARSED}, {_MESSAGES_DECODED.strip()},
versions AS (
  SELECT 'incident_lines' AS source, timezone('UTC', file_modified) AS updated_at, false AS deleted, -1 AS part, -1 AS place, line,
         occurred_at, arrest, domestic, {_master_columns(_unquoted)}
  FROM csv_kept
  UNION ALL
  SELECT 'incident_messages', broker_ts, false, kafka_partition, kafka_offset, '', occurred_at, arrest, domestic, {_master_columns(str)}
  FROM msg_ok
  UNION ALL
  SELECT 'incident_messages', timezone('UTC', broker_ts), true, kafka_partition, kafka_offset, '', NULL, NULL, NULL,
         {_clean("decode(msg_key)")}, {", ".join(["NULL"] * (len(_TEXT_COLUMNS) - 1))}
  FROM incident_messages WHERE msg_value IS NULL
),
latest AS (
  SELECT * FROM versions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source DESC, part DESC, place DESC, line DESC) = 1
)
SELECT id, source, updated_at, case_number, occurred_at, block, iucr, primary_type, description, location_description,
       arrest, domestic, beat, district, ward, community_area, fbi_code
FROM latest WHERE NOT deleted"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name, for queries whose result SQL can state."""
    return {
        "incident_csv_ingest": INCIDENT_CSV_INGEST_SQL,
        "csv_reject_reasons": CSV_REJECT_REASONS_SQL,
        "file_ingest_summary": FILE_INGEST_SUMMARY_SQL,
        "hourly_counts": HOURLY_COUNTS_SQL,
        "hourly_counts_sql": HOURLY_COUNTS_SQL,
        "top_hours": TOP_HOURS_SQL,
        "hourly_report": HOURLY_REPORT_SQL,
        "school_incidents": SCHOOL_INCIDENTS_SQL,
        "school_type_labels": SCHOOL_TYPE_LABELS_SQL,
        "school_counts": SCHOOL_COUNTS_SQL,
        "school_report": SCHOOL_REPORT_SQL,
        "batch_crime_analysis": BATCH_CRIME_ANALYSIS_SQL,
        "district_window_stats": DISTRICT_WINDOW_STATS_SQL,
        "incident_message_decode": INCIDENT_MESSAGE_DECODE_SQL,
        "message_reject_reasons": MESSAGE_REJECT_REASONS_SQL,
        "hourly_counts_from_messages": HOURLY_COUNTS_FROM_MESSAGES_SQL,
        "school_counts_from_messages": SCHOOL_COUNTS_FROM_MESSAGES_SQL,
        "future_dated_messages": FUTURE_DATED_MESSAGES_SQL,
        "reject_summary": REJECT_SUMMARY_SQL,
        "offense_code_load": OFFENSE_CODE_LOAD_SQL,
        "enrich_index_code": ENRICH_INDEX_CODE_SQL,
        "unmatched_offense_codes": UNMATCHED_OFFENSE_CODES_SQL,
        "district_counts": DISTRICT_COUNTS_SQL,
        "district_rates": DISTRICT_RATES_SQL,
        "daily_district_counts": DAILY_DISTRICT_COUNTS_SQL,
        "merge_daily_counts": MERGE_DAILY_COUNTS_SQL,
        "sliding_window_assignment": SLIDING_WINDOW_ASSIGNMENT_SQL,
        "batch_district_report": BATCH_DISTRICT_REPORT_SQL,
        "format_window_report": FORMAT_WINDOW_REPORT_SQL,
        "late_dropped_assignments": LATE_DROPPED_ASSIGNMENTS_SQL,
        "as_of_district_stats": AS_OF_DISTRICT_STATS_SQL,
        "closed_window_panes": CLOSED_WINDOW_PANES_SQL,
        "window_report_pane_lines": WINDOW_REPORT_PANE_LINES_SQL,
        "latest_incident_versions": LATEST_INCIDENT_VERSIONS_SQL,
        "incident_corrections": INCIDENT_CORRECTIONS_SQL,
        "latest_message_versions": LATEST_MESSAGE_VERSIONS_SQL,
        "district_trend": DISTRICT_TREND_SQL,
        "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
        "year_over_year_report": YEAR_OVER_YEAR_REPORT_SQL,
        "incident_hotspots": INCIDENT_HOTSPOTS_SQL,
        "late_report_forecast": LATE_REPORT_FORECAST_SQL,
        "topic_backfill": TOPIC_BACKFILL_SQL,
        "district_rate_outliers": DISTRICT_RATE_OUTLIERS_SQL,
        "arrest_clearance_curve": ARREST_CLEARANCE_CURVE_SQL,
        "incident_master": INCIDENT_MASTER_SQL,
    }
