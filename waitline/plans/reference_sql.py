"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a standalone query over the tables registered as views
under their own names.  They are executable specifications: the test suite
runs them next to the Spark plans and compares the results.
"""

# Clock text as minutes after midnight, -1 when unreadable.
_CLOCK = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*:\\s*[+-]?[0-9]+\\s*') "
    "THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) * 60"
    " + TRY_CAST(regexp_extract({c}, '([+-]?[0-9]+)\\s*$', 1) AS BIGINT)"
    " ELSE -1 END")

# Opening dates: least parseable YYYY-MM-DD per store.
_OPEN_DATES = """
    SELECT store_id, min(d) AS earliest_date FROM (
        SELECT store_id,
               CASE WHEN regexp_full_match(earliest_date,
                        '\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\\s*')
                    THEN CAST(try_strptime(trim(earliest_date), '%Y-%m-%d')
                              AS DATE) END AS d
        FROM open_dates) t
    WHERE d IS NOT NULL AND store_id IS NOT NULL GROUP BY store_id"""

# Response labels over every landed row.
_LABELS = """
    SELECT *, CASE WHEN label IN ('data', 'malformed')
                   THEN CAST(json_array_length(body, '$.times') AS INTEGER)
                   ELSE 0 END AS n_times
    FROM (SELECT r.*, CASE
        WHEN status IS NULL OR status >= 400 OR body IS NULL
             OR NOT coalesce(json_valid(body), false)
             OR json_type(body) <> 'OBJECT' THEN 'failed'
        WHEN json_type(body, '$.times') IS DISTINCT FROM 'ARRAY'
             OR json_array_length(body, '$.times') = 0 THEN 'empty'
        WHEN {bad} THEN 'malformed'
        ELSE 'data' END AS label
    FROM responses r) t""".format(bad=" OR ".join(
    f"(json_type(body, '$.{m}') IS NOT NULL AND "
    f"(json_type(body, '$.{m}') <> 'ARRAY' OR "
    f"json_array_length(body, '$.{m}') < json_array_length(body, '$.times')))"
    for m in ["wait_data", "actual_wait_data", "calls_data",
              "new_tickets_data"]))

_UTC8_DATE = "CAST(timezone('UTC', fetched_at) + INTERVAL 8 HOUR AS DATE)"

READ_OBSERVATION_RANGE = "SELECT * FROM observations"

READ_OPEN_DATES = _OPEN_DATES

DAILY_SUMMARY = """
    SELECT obs_date, count(DISTINCT store_id) AS stores, count(*) AS rows
    FROM observations GROUP BY obs_date"""

STORE_DAY_PROFILE = """
    WITH peak AS (SELECT obs_date, store_id, max(wait_data) AS mw
                  FROM observations GROUP BY ALL)
    SELECT o.obs_date, o.store_id, count(*) AS samples,
           max(o.wait_data) AS max_wait, avg(o.wait_data) AS mean_wait,
           arg_min_null(o.time, o.seq) FILTER (WHERE o.wait_data = p.mw)
               AS peak_time,
           sum(o.new_tickets_data) AS tickets,
           arg_min_null(o.time, o.seq) AS first_time,
           arg_max_null(o.time, o.seq) AS last_time
    FROM observations o JOIN peak p USING (obs_date, store_id)
    GROUP BY o.obs_date, o.store_id"""

REGION_DAILY_ROLLUP = """
    SELECT obs_date, region, count(DISTINCT store_id) AS stores,
           count(*) AS rows, avg(wait_data) AS mean_wait,
           max(wait_data) AS max_wait
    FROM observations GROUP BY obs_date, region"""

HOURLY_WAIT_PROFILE = """
    SELECT store_id, CAST(isodow(obs_date) AS INTEGER) AS weekday,
           CAST(((floor(m / 60) % 24) + 24) % 24 AS INTEGER) AS hour,
           avg(wait_data) AS mean_wait, count(*) AS samples
    FROM (SELECT *, {m} AS m FROM observations) t
    WHERE wait_data IS NOT NULL AND m <> -1
    GROUP BY ALL""".format(m=_CLOCK.format(c="time"))

WAIT_ESTIMATE_ERROR = """
    SELECT store_id, count(*) AS pairs,
           avg(abs(actual_wait_data - wait_data)) AS mean_abs_error,
           avg(actual_wait_data - wait_data) AS bias
    FROM observations
    WHERE wait_data IS NOT NULL AND actual_wait_data IS NOT NULL
    GROUP BY store_id"""

REGION_STORE_COUNTS = """
    SELECT region, count(DISTINCT store_id) AS stores
    FROM stores GROUP BY region"""

TOP_WAIT_STORES = """
    WITH s AS (
        SELECT store_id, avg(wait_data) AS mean_wait,
               arg_max_null(region, (obs_date, seq)) AS region
        FROM observations GROUP BY store_id)
    SELECT region, rank, store_id, mean_wait FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY region
               ORDER BY mean_wait DESC, store_id) AS INTEGER) AS rank
        FROM s WHERE mean_wait IS NOT NULL) t
    WHERE rank <= 10"""

DAILY_WAIT_PERCENTILES = """
    WITH v AS (
        SELECT obs_date, region, wait_data,
               row_number() OVER (PARTITION BY obs_date, region
                                  ORDER BY wait_data) AS rk,
               count(*) OVER (PARTITION BY obs_date, region) AS n
        FROM observations WHERE wait_data IS NOT NULL)
    SELECT obs_date, region, any_value(n) AS n,
           min(wait_data) FILTER (WHERE rk = (n + 1) // 2) AS p50,
           min(wait_data) FILTER (WHERE rk = (9 * n + 9) // 10) AS p90
    FROM v GROUP BY obs_date, region"""

METRIC_NULL_RATES = """
    SELECT store_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
           count(*) AS rows,
           avg(CASE WHEN wait_data IS NULL THEN 1.0 ELSE 0.0 END) AS wait_null,
           avg(CASE WHEN actual_wait_data IS NULL THEN 1.0 ELSE 0.0 END)
               AS actual_wait_null,
           avg(CASE WHEN calls_data IS NULL THEN 1.0 ELSE 0.0 END)
               AS calls_null,
           avg(CASE WHEN new_tickets_data IS NULL THEN 1.0 ELSE 0.0 END)
               AS new_tickets_null
    FROM observations GROUP BY ALL"""

STORED_DAY_GAPS = """
    SELECT store_id, prev + 1 AS gap_start, obs_date - 1 AS gap_end,
           CAST(obs_date - prev - 1 AS INTEGER) AS days
    FROM (SELECT store_id, obs_date,
                 lag(obs_date) OVER (PARTITION BY store_id ORDER BY obs_date)
                     AS prev
          FROM (SELECT DISTINCT store_id, obs_date FROM observations) d) t
    WHERE obs_date - prev > 1"""

INTRADAY_GAPS = """
    SELECT obs_date, store_id, seq AS from_seq, time AS from_time,
           next_time AS to_time, CAST(next_m - m AS INTEGER) AS minutes
    FROM (SELECT *, lead(m) OVER w AS next_m, lead(time) OVER w AS next_time
          FROM (SELECT obs_date, store_id, seq, time, {m} AS m
                FROM observations) c
          WHERE m <> -1
          WINDOW w AS (PARTITION BY obs_date, store_id ORDER BY seq)) t
    WHERE next_m IS NOT NULL AND next_m - m > 30""".format(
    m=_CLOCK.format(c="time"))

SAMPLING_INTERVAL = """
    WITH d AS (
        SELECT store_id, next_m - m AS d
        FROM (SELECT *, lead(m) OVER (PARTITION BY obs_date, store_id
                                      ORDER BY seq) AS next_m
              FROM (SELECT obs_date, store_id, seq, {m} AS m
                    FROM observations) c WHERE m <> -1) t
        WHERE next_m - m > 0),
    h AS (SELECT store_id, d, count(*) AS c FROM d GROUP BY ALL)
    SELECT store_id, CAST(arg_max(d, (c, -d)) AS INTEGER) AS interval,
           max(c) / sum(c) AS share, CAST(sum(c) AS BIGINT) AS pairs
    FROM h GROUP BY store_id""".format(m=_CLOCK.format(c="time"))

STORE_ACTIVITY = """
    WITH ids AS (SELECT store_id FROM stores UNION
                 SELECT store_id FROM observations UNION
                 SELECT store_id FROM open_dates),
    o AS (SELECT store_id, min(obs_date) AS first_day,
                 max(obs_date) AS last_day,
                 count(DISTINCT obs_date) AS stored_days, count(*) AS rows
          FROM observations GROUP BY store_id),
    od AS ({open_dates})
    SELECT i.store_id, o.first_day, o.last_day,
           coalesce(o.stored_days, 0) AS stored_days,
           coalesce(o.rows, 0) AS rows, od.earliest_date,
           i.store_id IN (SELECT store_id FROM stores) AS in_dimension
    FROM ids i LEFT JOIN o USING (store_id) LEFT JOIN od USING (store_id)
    WHERE i.store_id IS NOT NULL""".format(open_dates=_OPEN_DATES)

DUPLICATE_KEYS_REPORT = """
    SELECT obs_date, store_id, time, count(*) AS rows,
           count(DISTINCT (wait_data, actual_wait_data, calls_data,
                           new_tickets_data)) AS variants,
           min(seq) AS first_seq
    FROM observations GROUP BY obs_date, store_id, time
    HAVING count(*) > 1"""

STORE_NAME_HISTORY = """
    SELECT store_id, store_name, region, min(obs_date) AS first_day,
           max(obs_date) AS last_day, count(DISTINCT obs_date) AS days
    FROM observations GROUP BY store_id, store_name, region"""

ORPHAN_OBSERVATIONS = """
    SELECT obs_date, store_id, count(*) AS rows FROM observations
    WHERE store_id NOT IN (SELECT store_id FROM stores
                           WHERE store_id IS NOT NULL)
    GROUP BY obs_date, store_id"""

DIMENSION_CONFLICTS = """
    SELECT store_id, store_name, region, address,
           count(*) OVER (PARTITION BY store_id) AS listings
    FROM stores QUALIFY listings > 1"""

OPEN_DATE_CONSISTENCY = """
    WITH f AS (SELECT store_id, min(obs_date) AS first_day
               FROM observations GROUP BY store_id),
    od AS ({open_dates})
    SELECT store_id, first_day, earliest_date,
           CASE WHEN earliest_date IS NULL THEN 'missing' ELSE 'late' END
               AS issue,
           CASE WHEN earliest_date IS NOT NULL
                THEN CAST(earliest_date - first_day AS INTEGER) END
               AS days_late
    FROM f LEFT JOIN od USING (store_id)
    WHERE earliest_date IS NULL OR earliest_date > first_day""".format(
    open_dates=_OPEN_DATES)

STORED_STORE_DAYS = """
    SELECT DISTINCT obs_date, store_id, CAST(NULL AS VARCHAR) AS store_name,
           CAST(NULL AS VARCHAR) AS region FROM observations"""

CLASSIFY_RESPONSES = """
    SELECT store_id, chunk_start, chunk_end, fetched_at, status, label,
           n_times FROM ({labels}) l""".format(labels=_LABELS)

LATEST_RESPONSES = """
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY store_id, chunk_start, chunk_end
                               ORDER BY fetched_at DESC) = 1"""

RESPONSE_STATUS_SUMMARY = """
    SELECT {day} AS fetch_day, label, count(*) AS responses,
           count(DISTINCT store_id) AS stores,
           CAST(sum(n_times) AS BIGINT) AS samples
    FROM ({labels}) l GROUP BY ALL""".format(day=_UTC8_DATE, labels=_LABELS)

LANDING_DELAY = """
    SELECT store_id, CAST({day} - chunk_end AS INTEGER) AS delay_days,
           count(*) AS responses,
           count(*) FILTER (WHERE label = 'failed') AS failed
    FROM ({labels}) l GROUP BY ALL""".format(day=_UTC8_DATE, labels=_LABELS)

UNMATCHED_RESPONSES = """
    SELECT store_id, count(*) AS responses,
           CAST(sum(n_times) AS BIGINT) AS samples,
           min(chunk_start) AS first_chunk, max(chunk_end) AS last_chunk
    FROM ({labels}) l
    WHERE label = 'data' AND store_id NOT IN
          (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
    GROUP BY store_id""".format(labels=_LABELS)

REFETCH_CHANGES = """
    SELECT store_id, chunk_start, chunk_end, count(*) AS fetches,
           count(DISTINCT (status, body)) AS versions,
           min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
           count(DISTINCT (status, body)) > 1 AS changed
    FROM responses GROUP BY ALL HAVING count(*) > 1"""

UNLOADED_RESPONSES = """
    WITH latest AS (
        SELECT * FROM ({labels}) l WHERE chunk_start = chunk_end
        QUALIFY row_number() OVER (PARTITION BY store_id, chunk_start,
                                   chunk_end ORDER BY fetched_at DESC) = 1)
    SELECT store_id, chunk_start, fetched_at, n_times FROM latest
    WHERE label = 'data'
      AND store_id IN (SELECT store_id FROM stores)
      AND NOT EXISTS (SELECT 1 FROM observations o
                      WHERE o.store_id = latest.store_id
                        AND o.obs_date = latest.chunk_start)""".format(
    labels=_LABELS)

STORE_DAY_COMPLETENESS = """
    WITH d AS (SELECT obs_date, store_id,
                      CAST(isodow(obs_date) AS INTEGER) AS weekday,
                      count(*) AS samples
               FROM observations GROUP BY obs_date, store_id),
    u AS (SELECT store_id, weekday,
                 quantile_cont(samples, 0.5) AS usual_samples
          FROM d GROUP BY store_id, weekday)
    SELECT obs_date, store_id, weekday, samples, usual_samples,
           samples / usual_samples AS ratio,
           CASE WHEN samples / usual_samples < 0.8 THEN 'partial'
                WHEN samples / usual_samples > 1.2 THEN 'extra'
                ELSE 'normal' END AS status
    FROM d JOIN u USING (store_id, weekday)"""

SAMPLE_STORE_DAYS = """
    WITH days AS (
        SELECT obs_date FROM (SELECT DISTINCT obs_date FROM observations) d
        ORDER BY md5(concat_ws('|', '42', strftime(obs_date, '%Y-%m-%d'))),
                 obs_date
        LIMIT 5)
    SELECT obs_date, store_id FROM (
        SELECT obs_date, store_id, row_number() OVER (
                   PARTITION BY obs_date
                   ORDER BY md5(concat_ws('|', '42',
                                          strftime(obs_date, '%Y-%m-%d'),
                                          CAST(store_id AS VARCHAR))),
                            store_id) AS rn
        FROM (SELECT DISTINCT obs_date, store_id FROM observations
              WHERE obs_date IN (SELECT obs_date FROM days)) p) t
    WHERE rn <= 10"""

CHECK_BLOCKS = """
    WITH stored AS (SELECT obs_date, store_id, count(*) AS stored_rows
                    FROM observations GROUP BY obs_date, store_id),
    src AS (
        SELECT store_id, chunk_start AS obs_date, label, n_times
        FROM ({labels}) l WHERE chunk_start = chunk_end
        QUALIFY row_number() OVER (PARTITION BY store_id, chunk_start,
                                   chunk_end ORDER BY fetched_at DESC) = 1)
    SELECT s.obs_date, s.store_id, s.stored_rows,
           CASE WHEN src.label = 'data' THEN CAST(src.n_times AS BIGINT) END
               AS source_rows,
           CASE WHEN src.label IS DISTINCT FROM 'data' THEN 'ghost'
                WHEN s.stored_rows <> src.n_times THEN 'length_mismatch'
                ELSE 'same_length' END AS status
    FROM stored s LEFT JOIN src USING (obs_date, store_id)""".format(
    labels=_LABELS)

DATA_FRESHNESS = """
    WITH last AS (SELECT store_id, max(obs_date) AS last_day
                  FROM observations GROUP BY store_id)
    SELECT i.store_id, last.last_day,
           CAST(CAST(timezone('UTC', now()) + INTERVAL 8 HOUR AS DATE) - 1
                - last.last_day AS INTEGER) AS lag_days
    FROM (SELECT DISTINCT store_id FROM stores) i
    LEFT JOIN last USING (store_id)"""

# Store objects of the usable pages of the listed regions.
_CATALOG = """
    WITH latest AS (SELECT body FROM regions_raw
                    ORDER BY fetched_at DESC LIMIT 1),
    names AS (SELECT unnest(CAST(json_extract(body, '$.regions')
                                 AS VARCHAR[])) AS region FROM latest),
    pages AS (SELECT body FROM stores_raw
              WHERE region IN (SELECT region FROM names)
                AND status IS NOT NULL AND status < 400
                AND coalesce(json_valid(body), false)),
    objs AS (SELECT unnest(CAST(json_extract(body, '$.stores')
                                AS JSON[])) AS s FROM pages
             WHERE json_type(body, '$.stores') = 'ARRAY')
    SELECT TRY_CAST(s ->> 'id' AS BIGINT) AS store_id,
           s ->> 'name' AS store_name, s ->> 'region' AS region,
           s ->> 'address' AS address
    FROM objs"""

DECODE_CATALOG = _CATALOG

CATALOG_DUPLICATE_STORES = """
    SELECT store_id, count(*) AS listings,
           list_sort(list_distinct(list(region) FILTER (
               WHERE region IS NOT NULL))) AS regions
    FROM ({catalog}) c GROUP BY store_id HAVING count(*) > 1""".format(
    catalog=_CATALOG)

SNAPSHOT_CHANGES = """
    WITH old AS (SELECT store_id, store_name, region, address FROM stores),
    new AS ({catalog})
    SELECT 'old' AS side, * FROM (SELECT * FROM old EXCEPT ALL
                                  SELECT * FROM new) o
    UNION ALL
    SELECT 'new' AS side, * FROM (SELECT * FROM new EXCEPT ALL
                                  SELECT * FROM old) n""".format(
    catalog=_CATALOG)

CATALOG_REGION_STATUS = """
    WITH latest AS (SELECT status, body FROM regions_raw
                    ORDER BY fetched_at DESC LIMIT 1),
    names AS (
        SELECT DISTINCT unnest(CAST(json_extract(body, '$.regions')
                                    AS VARCHAR[])) AS region
        FROM latest
        WHERE status IS NOT NULL AND status < 400
          AND coalesce(json_valid(body), false)
          AND json_type(body, '$.regions') = 'ARRAY'),
    p AS (
        SELECT region,
               status IS NULL OR status >= 400
                   OR NOT coalesce(json_valid(body), false) AS failed,
               coalesce(json_type(body, '$.stores') = 'ARRAY', false)
                   AS has_list,
               coalesce(json_array_length(body, '$.stores'), 0) AS n
        FROM stores_raw),
    per AS (
        SELECT region, count(*) AS pages,
               count(*) FILTER (WHERE failed) AS failed_pages,
               count(*) FILTER (WHERE NOT failed AND (NOT has_list OR n = 0))
                   AS empty_pages,
               CAST(sum(CASE WHEN NOT failed AND has_list THEN n ELSE 0 END)
                    AS BIGINT) AS stores
        FROM p GROUP BY region)
    SELECT r.region, r.region IN (SELECT region FROM names) AS listed,
           coalesce(pages, 0) AS pages,
           coalesce(failed_pages, 0) AS failed_pages,
           coalesce(empty_pages, 0) AS empty_pages,
           coalesce(stores, 0) AS stores
    FROM (SELECT region FROM names UNION SELECT region FROM stores_raw) r
    LEFT JOIN per USING (region)"""

BUSY_DAY_INDEX = """
    WITH level AS (
        SELECT obs_date, store_id, isodow(obs_date) AS weekday,
               avg(wait_data) AS level, arg_min_null(region, seq) AS region
        FROM observations GROUP BY obs_date, store_id
        HAVING avg(wait_data) IS NOT NULL),
    usual AS (SELECT store_id, weekday, median(level) AS usual
              FROM level GROUP BY store_id, weekday)
    SELECT obs_date, region, count(*) AS stores,
           median(level / usual) AS busy_index
    FROM level JOIN usual USING (store_id, weekday)
    WHERE usual <> 0 GROUP BY obs_date, region"""

# Registered report name -> reference SQL.
BY_QUERY = {
    "read_observation_range": READ_OBSERVATION_RANGE,
    "read_open_dates": READ_OPEN_DATES,
    "daily_summary": DAILY_SUMMARY,
    "store_day_profile": STORE_DAY_PROFILE,
    "region_daily_rollup": REGION_DAILY_ROLLUP,
    "hourly_wait_profile": HOURLY_WAIT_PROFILE,
    "wait_estimate_error": WAIT_ESTIMATE_ERROR,
    "region_store_counts": REGION_STORE_COUNTS,
    "top_wait_stores": TOP_WAIT_STORES,
    "daily_wait_percentiles": DAILY_WAIT_PERCENTILES,
    "metric_null_rates": METRIC_NULL_RATES,
    "stored_day_gaps": STORED_DAY_GAPS,
    "intraday_gaps": INTRADAY_GAPS,
    "sampling_interval": SAMPLING_INTERVAL,
    "store_activity": STORE_ACTIVITY,
    "duplicate_keys_report": DUPLICATE_KEYS_REPORT,
    "store_name_history": STORE_NAME_HISTORY,
    "orphan_observations": ORPHAN_OBSERVATIONS,
    "dimension_conflicts": DIMENSION_CONFLICTS,
    "open_date_consistency": OPEN_DATE_CONSISTENCY,
    "stored_store_days": STORED_STORE_DAYS,
    "response_status_summary": RESPONSE_STATUS_SUMMARY,
    "landing_delay": LANDING_DELAY,
    "unmatched_responses": UNMATCHED_RESPONSES,
    "refetch_changes": REFETCH_CHANGES,
    "unloaded_responses": UNLOADED_RESPONSES,
    "store_day_completeness": STORE_DAY_COMPLETENESS,
    "sample_store_days": SAMPLE_STORE_DAYS,
    "check_blocks": CHECK_BLOCKS,
    "data_freshness": DATA_FRESHNESS,
    "busy_day_index": BUSY_DAY_INDEX,
}
