"""Reference SQL (DuckDB dialect) for the feed, lookup and gold reports.

Each statement builds on the shared chain in ``star_sql.STAR_CTES`` and restates what the
matching Spark report returns; tests compare the two row for row.
"""

from .star_sql import STAR_CTES

_MOVIE_DAYS = """,
fm AS (
  SELECT f.*, m.imdb_id, m.distributor, m.release_year, m.genre, d.full_date, d.year, d.month,
         d.week_of_year, d.day_of_week, d.day_name
  FROM fact f JOIN dim_movie m ON f.movie_key = m.movie_key
  JOIN dim_date d ON f.date_key = d.date_key
),
days AS (
  SELECT imdb_id, full_date, CAST(sum(revenue) AS DECIMAL(28,0)) AS day_revenue
  FROM fm GROUP BY imdb_id, full_date
),
titles AS (SELECT imdb_id, min(title) AS title FROM dim_movie GROUP BY imdb_id)
"""

GOLD_CTES = STAR_CTES.rstrip() + _MOVIE_DAYS

LATEST_FILE_VERSIONS_SQL = STAR_CTES + """
SELECT v.path, v.file_id, v.modified_at, v.size_bytes, v.versions,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM (
  SELECT path, arg_max(file_id, (modified_at, size_bytes, file_id)) AS file_id,
         max(modified_at) AS modified_at,
         arg_max(size_bytes, (modified_at, size_bytes, file_id)) AS size_bytes,
         CAST(count(*) AS BIGINT) AS versions
  FROM landed_files GROUP BY path
) v
LEFT JOIN (SELECT file_id, count(*) AS records FROM revenue_records GROUP BY file_id) c
  ON v.file_id = c.file_id
"""

FEED_QUALITY_BY_FILE_SQL = STAR_CTES + """
SELECT f.file_id, f.path,
  CAST(coalesce(q.records, 0) AS BIGINT) AS records,
  CAST(coalesce(q.accepted, 0) AS BIGINT) AS accepted,
  CAST(coalesce(q.rejected, 0) AS BIGINT) AS rejected,
  CAST(coalesce(q.null_ids, 0) AS BIGINT) AS null_ids,
  CAST(coalesce(q.records, 0) - coalesce(d.distinct_rows, 0) AS BIGINT) AS repeated_rows,
  CAST(coalesce(q.late_records, 0) AS BIGINT) AS late_records
FROM landed_files f
LEFT JOIN (
  SELECT file_id, count(*) AS records,
    count(*) FILTER (WHERE reason = '') AS accepted,
    count(*) FILTER (WHERE reason <> '') AS rejected,
    count(*) FILTER (WHERE id IS NULL) AS null_ids,
    count(*) FILTER (WHERE reason = ''
      AND CAST(timezone('UTC', modified_at) AS DATE) - t_date > 7) AS late_records
  FROM judged GROUP BY file_id
) q ON f.file_id = q.file_id
LEFT JOIN (
  SELECT file_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM revenue_records) GROUP BY file_id
) d ON f.file_id = d.file_id
"""

CONFLICTING_REVENUE_IDS_SQL = STAR_CTES + """
SELECT id, CAST(count(DISTINCT (date, title, revenue, theaters, distributor)) AS BIGINT) AS versions,
  CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
  min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM accepted WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT (date, title, revenue, theaters, distributor)) >= 2
"""

DUPLICATE_FEED_ROWS_SQL = """
SELECT file_id, id, date, title, revenue, theaters, distributor, CAST(count(*) AS BIGINT) AS copies
FROM revenue_records
GROUP BY file_id, id, date, title, revenue, theaters, distributor
HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = STAR_CTES + """
SELECT file_id, id, date AS revenue_date, title, revenue, modified_at,
       CAST(CAST(timezone('UTC', modified_at) AS DATE) - date AS INTEGER) AS lateness_days
FROM accepted
WHERE date IS NOT NULL AND CAST(timezone('UTC', modified_at) AS DATE) - date > 7
"""

DISTRIBUTOR_NAME_VARIANTS_SQL = STAR_CTES + """
SELECT upper(trim(distributor, ' ')) AS name_key,
  CAST(count(DISTINCT distributor) AS BIGINT) AS names, CAST(count(*) AS BIGINT) AS records,
  list_sort(list(DISTINCT distributor)) AS names_list
FROM accepted WHERE distributor IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT distributor) >= 2
"""

TITLE_SPELLING_FANOUT_SQL = STAR_CTES + """
SELECT upper(trim(title, ' ')) AS title_key,
  CAST(count(DISTINCT title) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS records,
  list_sort(list(DISTINCT title)) AS spellings_list
FROM bronze_revenue WHERE title IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT title) >= 2
"""

REVENUE_WITHOUT_METADATA_SQL = STAR_CTES + """
SELECT title_jk, CAST(count(*) AS BIGINT) AS records,
  CAST(sum(revenue) AS DECIMAL(28,0)) AS total_revenue,
  min(revenue_date) AS first_date, max(revenue_date) AS last_date,
  CAST(count(DISTINCT title) AS BIGINT) AS spellings
FROM silver_revenue
WHERE title_jk NOT IN (SELECT title_jk FROM silver_movies WHERE title_jk IS NOT NULL)
GROUP BY title_jk
"""

LOOKUP_RUN_TIMING_SQL = STAR_CTES + """
SELECT run_id, CAST(count(DISTINCT worker) AS BIGINT) AS workers,
  CAST(count(*) AS BIGINT) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
  (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 AS span_seconds,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM log l2 WHERE l2.run_id = l.run_id GROUP BY worker))
    AS max_worker_requests
FROM log l GROUP BY run_id
"""

LATE_RESOLVED_TITLES_SQL = STAR_CTES + """
SELECT upper(trim(title, ' ')) AS title_key, min(run_id) AS first_run,
  min(run_id) FILTER (WHERE outcome = 'hit') AS hit_run,
  CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS misses,
  CAST(count(*) AS BIGINT) AS attempts
FROM marked WHERE kept AND outcome IN ('hit', 'skipped')
GROUP BY 1 HAVING count(*) FILTER (WHERE outcome = 'skipped') > 0
"""

MOVIE_ID_ALIASES_SQL = STAR_CTES + """
SELECT imdb_id, CAST(count(DISTINCT title_jk) AS BIGINT) AS title_keys,
  CAST(count(*) AS BIGINT) AS rows, list_sort(list(DISTINCT title_jk)) AS keys_list
FROM silver_movies WHERE imdb_id IS NOT NULL
GROUP BY imdb_id HAVING count(DISTINCT title_jk) >= 2
"""

DAILY_REVENUE_TOTALS_SQL = GOLD_CTES + """
SELECT f.date_key, d.full_date, CAST(sum(f.revenue) AS DECIMAL(28,0)) AS total_revenue,
  CAST(count(*) AS BIGINT) AS facts, CAST(count(DISTINCT f.movie_key) AS BIGINT) AS movies,
  CAST(sum(f.theaters) AS DECIMAL(20,0)) AS theaters
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY f.date_key, d.full_date
"""

WEEKLY_REVENUE_BY_DISTRIBUTOR_SQL = GOLD_CTES + """
SELECT CAST(isoyear(full_date) AS BIGINT) AS iso_year, week_of_year AS iso_week, distributor,
  CAST(sum(revenue) AS DECIMAL(28,0)) AS total_revenue, CAST(count(*) AS BIGINT) AS facts,
  CAST(count(DISTINCT date_key) AS BIGINT) AS days
FROM fm GROUP BY 1, 2, 3
"""

MONTHLY_REVENUE_BY_GENRE_SQL = GOLD_CTES + """,
genres AS (
  SELECT movie_key, NULL::VARCHAR AS genre FROM dim_movie WHERE genre IS NULL
  UNION ALL
  SELECT DISTINCT movie_key, g AS genre
  FROM (SELECT movie_key, trim(unnest(string_split(genre, ',')), ' ') AS g
        FROM dim_movie WHERE genre IS NOT NULL)
  WHERE g <> ''
)
SELECT year, month, g.genre, CAST(sum(revenue) AS DECIMAL(28,0)) AS total_revenue,
  CAST(count(DISTINCT fm.movie_key) AS BIGINT) AS movies, CAST(count(*) AS BIGINT) AS facts
FROM fm JOIN genres g ON fm.movie_key = g.movie_key
GROUP BY year, month, g.genre
"""

RUNNING_TOTAL_PER_MOVIE_SQL = GOLD_CTES + """
SELECT imdb_id, full_date, day_revenue,
  CAST(sum(day_revenue) OVER (PARTITION BY imdb_id ORDER BY full_date) AS DECIMAL(38,0))
    AS running_total,
  CAST(row_number() OVER (PARTITION BY imdb_id ORDER BY full_date) AS BIGINT) AS day_number
FROM days
"""

OPENING_DAYS_REVENUE_SQL = GOLD_CTES + """
SELECT d.imdb_id, t.title, d.first_date,
  CAST(d.opening_revenue AS DECIMAL(28,0)) AS opening_revenue,
  CAST(d.total_revenue AS DECIMAL(28,0)) AS total_revenue,
  CASE WHEN d.total_revenue <> 0
       THEN CAST(d.opening_revenue AS DOUBLE) / CAST(d.total_revenue AS DOUBLE) END AS opening_share
FROM (
  SELECT imdb_id, min(full_date) AS first_date,
    coalesce(sum(day_revenue) FILTER (WHERE full_date - first_d < 3), 0) AS opening_revenue,
    sum(day_revenue) AS total_revenue
  FROM (SELECT *, min(full_date) OVER (PARTITION BY imdb_id) AS first_d FROM days)
  GROUP BY imdb_id
) d LEFT JOIN titles t ON d.imdb_id = t.imdb_id
"""

DAY_OVER_DAY_CHANGE_SQL = GOLD_CTES + """
SELECT imdb_id, full_date, day_revenue, prev_date, prev_revenue,
  CAST(day_revenue - prev_revenue AS DECIMAL(29,0)) AS change,
  CAST(full_date - prev_date AS INTEGER) AS gap_days
FROM (
  SELECT *, lag(full_date) OVER w AS prev_date, lag(day_revenue) OVER w AS prev_revenue
  FROM days WINDOW w AS (PARTITION BY imdb_id ORDER BY full_date)
)
"""

MOVING_AVERAGE_7DAY_SQL = GOLD_CTES + """
SELECT a.imdb_id, a.full_date, a.day_revenue,
  CAST(sum(b.day_revenue) AS DOUBLE) / 7 AS avg_7d, CAST(count(*) AS BIGINT) AS days_7d
FROM days a JOIN days b
  ON a.imdb_id = b.imdb_id AND b.full_date BETWEEN a.full_date - 6 AND a.full_date
GROUP BY a.imdb_id, a.full_date, a.day_revenue
"""

REVENUE_PER_THEATER_SQL = GOLD_CTES + """
SELECT fm.imdb_id, t.title, CAST(sum(revenue) AS DECIMAL(28,0)) AS revenue,
  CAST(sum(theaters) AS DECIMAL(20,0)) AS theater_days,
  CAST(sum(revenue) AS DOUBLE) / CAST(sum(theaters) AS DOUBLE) AS per_theater
FROM fm LEFT JOIN titles t ON fm.imdb_id = t.imdb_id
WHERE theaters > 0
GROUP BY fm.imdb_id, t.title
"""

DISTRIBUTOR_MARKET_SHARE_SQL = GOLD_CTES + """
SELECT year, month, distributor, CAST(revenue AS DECIMAL(28,0)) AS revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY year, month) <> 0
       THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE)
  END AS share
FROM (SELECT year, month, distributor, sum(revenue) AS revenue FROM fm GROUP BY 1, 2, 3)
"""

TOP_MOVIE_PER_DAY_SQL = GOLD_CTES + """
SELECT d.full_date, d.imdb_id, t.title, d.day_revenue,
  CAST(count(*) OVER (PARTITION BY d.full_date) AS BIGINT) AS tied
FROM days d LEFT JOIN titles t ON d.imdb_id = t.imdb_id
WHERE d.day_revenue = (SELECT max(day_revenue) FROM days x WHERE x.full_date = d.full_date)
"""

TOP_N_PER_DISTRIBUTOR_SQL = STAR_CTES + """
SELECT distributor, place, revenue_rank, title, release_year, total_revenue
FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY distributor ORDER BY total_revenue DESC) AS BIGINT) AS place
  FROM ranking WHERE distributor IS NOT NULL
) WHERE place <= 3
"""

RATING_BAND_REVENUE_SQL = STAR_CTES + """
SELECT CAST(floor(imdb_rating) AS BIGINT) AS band, CAST(count(*) AS BIGINT) AS movies,
  CAST(sum(total_revenue) AS DECIMAL(38,0)) AS total_revenue,
  CAST(sum(total_revenue) AS DOUBLE) / count(*) AS avg_revenue, min(revenue_rank) AS best_rank
FROM ranking GROUP BY 1
"""

RELEASE_TO_FIRST_REVENUE_SQL = GOLD_CTES + """
SELECT m.imdb_id, m.title, m.released_date, f.first_date,
  CAST(f.first_date - m.released_date AS INTEGER) AS days
FROM (SELECT imdb_id, min(full_date) AS first_date FROM days GROUP BY imdb_id) f
JOIN (SELECT imdb_id, min(title) AS title, min(released_date) AS released_date
      FROM dim_movie GROUP BY imdb_id) m ON f.imdb_id = m.imdb_id
WHERE m.released_date IS NOT NULL
"""

RATINGS_PIVOT_SQL = STAR_CTES + """
SELECT imdb_id,
  max(rating_score_100) FILTER (WHERE rating_source = 'Users') AS users_score,
  max(rating_score_100) FILTER (WHERE rating_source = 'Critics') AS critics_score,
  max(rating_score_100) FILTER (WHERE rating_source = 'Press') AS press_score,
  CAST(count(DISTINCT rating_source) AS BIGINT) AS sources,
  CAST(count(*) FILTER (WHERE rating_score_100 IS NULL) AS BIGINT) AS unscored
FROM silver_ratings WHERE imdb_id IS NOT NULL GROUP BY imdb_id
"""

RATING_SOURCE_SUMMARY_SQL = STAR_CTES + """
SELECT rating_source, CAST(count(*) AS BIGINT) AS ratings,
  CAST(count(rating_score_100) AS BIGINT) AS scored,
  CAST(count(DISTINCT imdb_id) AS BIGINT) AS movies,
  avg(CAST(rating_score_100 AS DOUBLE)) AS avg_score,
  min(rating_score_100) AS min_score, max(rating_score_100) AS max_score
FROM silver_ratings GROUP BY rating_source
"""

BOX_OFFICE_VS_FEED_SQL = GOLD_CTES + """
SELECT f.imdb_id, o.box_office, f.feed_revenue,
  CASE WHEN o.box_office <> 0 THEN CAST(f.feed_revenue AS DOUBLE) / o.box_office END AS ratio
FROM (SELECT imdb_id, CAST(sum(revenue) AS DECIMAL(28,0)) AS feed_revenue FROM fm GROUP BY imdb_id) f
JOIN (SELECT imdb_id, max(box_office) AS box_office FROM dim_movie GROUP BY imdb_id) o
  ON f.imdb_id = o.imdb_id
WHERE o.box_office IS NOT NULL
"""

WEEKDAY_PROFILE_SQL = GOLD_CTES + """
SELECT day_of_week, day_name, CAST(count(DISTINCT date_key) AS BIGINT) AS days,
  CAST(sum(revenue) AS DECIMAL(28,0)) AS total_revenue,
  CAST(sum(revenue) AS DOUBLE) / count(DISTINCT date_key) AS avg_per_day
FROM (SELECT f.*, d.day_of_week, d.day_name FROM fact f JOIN dim_date d ON f.date_key = d.date_key)
GROUP BY day_of_week, day_name
"""

DISTRIBUTOR_YEAR_ROLLUP_SQL = GOLD_CTES + """
SELECT CAST(CASE grouping(distributor, release_year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
    AS level,
  distributor, release_year, CAST(sum(revenue) AS DECIMAL(38,0)) AS total_revenue,
  CAST(count(DISTINCT imdb_id) AS BIGINT) AS movies, CAST(count(*) AS BIGINT) AS facts
FROM (SELECT f.revenue, m.distributor, m.release_year, m.imdb_id
      FROM fact f JOIN dim_movie m ON f.movie_key = m.movie_key)
GROUP BY ROLLUP (distributor, release_year)
"""

REVENUE_QUANTILES_SQL = GOLD_CTES + """
SELECT distributor, CAST(count(*) AS BIGINT) AS facts,
  quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS p50,
  quantile_cont(CAST(revenue AS DOUBLE), 0.9) AS p90,
  min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM (SELECT f.revenue, m.distributor FROM fact f JOIN dim_movie m ON f.movie_key = m.movie_key)
GROUP BY distributor
"""

REVENUE_DATE_GAPS_SQL = GOLD_CTES + """
SELECT imdb_id, full_date + 1 AS gap_start, next_date - 1 AS gap_end,
  CAST(next_date - full_date - 1 AS INTEGER) AS gap_days
FROM (SELECT imdb_id, full_date,
             lead(full_date) OVER (PARTITION BY imdb_id ORDER BY full_date) AS next_date
      FROM days)
WHERE next_date - full_date > 1
"""

MOVIE_RUN_SUMMARY_SQL = GOLD_CTES + """
SELECT imdb_id, min(full_date) AS first_date, max(full_date) AS last_date,
  CAST(count(*) AS BIGINT) AS days_with_revenue,
  CAST(max(full_date) - min(full_date) + 1 AS INTEGER) AS span_days,
  CAST(sum(day_revenue) AS DECIMAL(28,0)) AS total_revenue,
  arg_min(full_date, (-day_revenue, full_date)) AS peak_date,
  max(day_revenue) AS peak_revenue
FROM days GROUP BY imdb_id
"""

DAILY_REVENUE_ANOMALIES_SQL = GOLD_CTES + """
SELECT imdb_id, full_date, day_revenue, mean, std,
  (CAST(day_revenue AS DOUBLE) - mean) / std AS z
FROM (
  SELECT *, count(*) OVER w AS n, avg(CAST(day_revenue AS DOUBLE)) OVER w AS mean,
         stddev_pop(CAST(day_revenue AS DOUBLE)) OVER w AS std
  FROM days WINDOW w AS (PARTITION BY imdb_id)
)
WHERE n >= 7 AND std > 0 AND abs(CAST(day_revenue AS DOUBLE) - mean) > 3 * std
"""

DECAY_RATE_PER_MOVIE_SQL = GOLD_CTES + """
SELECT imdb_id, CAST(points AS BIGINT) AS points, -(sxy / sxx) AS decay_per_day,
  CASE WHEN sxy / sxx < 0 THEN ln(2) / (-(sxy / sxx)) END AS half_life_days,
  CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM (
  SELECT imdb_id, count(*) AS points, covar_pop(y, x) AS sxy, var_pop(x) AS sxx, var_pop(y) AS syy
  FROM (
    SELECT imdb_id, CAST(full_date - min(full_date) OVER (PARTITION BY imdb_id) AS DOUBLE) AS x,
           ln(CAST(day_revenue AS DOUBLE)) AS y
    FROM days WHERE day_revenue > 0
  ) GROUP BY imdb_id
)
WHERE points >= 5 AND sxx > 0
"""

CORRECTED_MOVIE_REVENUE_SQL = STAR_CTES + """,
ok AS (SELECT * FROM accepted WHERE date IS NOT NULL AND title IS NOT NULL AND revenue IS NOT NULL),
latest AS (
  SELECT id, date, title, revenue FROM ok WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_id DESC, revenue DESC) = 1
  UNION ALL
  SELECT id, date, title, revenue FROM ok WHERE id IS NULL
),
key_movie AS (
  SELECT title_jk, min(imdb_id) AS imdb_id FROM silver_movies WHERE imdb_id IS NOT NULL GROUP BY title_jk
)
SELECT k.imdb_id, CAST(sum(l.revenue) AS DECIMAL(28,0)) AS total_revenue,
  CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT l.date) AS BIGINT) AS days
FROM latest l JOIN key_movie k ON upper(trim(l.title, ' ')) = k.title_jk
GROUP BY k.imdb_id
"""

DISTRIBUTOR_LEADERBOARD_SQL = GOLD_CTES + """
SELECT CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS place, distributor, movies,
  facts, total_revenue,
  CASE WHEN sum(total_revenue) OVER () <> 0
       THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS share
FROM (
  SELECT distributor, CAST(count(DISTINCT imdb_id) AS BIGINT) AS movies,
    CAST(count(*) AS BIGINT) AS facts, CAST(sum(revenue) AS DECIMAL(38,0)) AS total_revenue
  FROM fm GROUP BY distributor
)
"""

DISTRIBUTOR_HISTORY_SQL = STAR_CTES.rstrip() + """,
weeks AS (
  SELECT title_jk, CAST(date_trunc('week', revenue_date) AS DATE) AS week, count(*) AS records, sum(revenue) AS revenue
  FROM silver_revenue GROUP BY 1, 2
),
named AS (
  SELECT title_jk, CAST(date_trunc('week', revenue_date) AS DATE) AS week, upper(distributor) AS distributor
  FROM silver_revenue WHERE distributor IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY title_jk, week ORDER BY count(*) DESC, upper(distributor)) = 1
),
begins AS (
  SELECT title_jk, week, distributor, lag(distributor) OVER (PARTITION BY title_jk ORDER BY week) AS former FROM named
  QUALIFY former IS DISTINCT FROM distributor
),
first_weeks AS (SELECT title_jk, min(week) AS week FROM weeks GROUP BY 1),
periods AS (
  SELECT f.title_jk, b.distributor, CASE WHEN b.former IS NULL THEN f.week ELSE b.week END AS valid_from,
    CAST(lead(b.week) OVER (PARTITION BY f.title_jk ORDER BY b.week) - 1 AS DATE) AS valid_to
  FROM first_weeks f LEFT JOIN begins b USING (title_jk)
)
SELECT p.title_jk, p.valid_from, p.valid_to, p.distributor, CAST(sum(w.records) AS BIGINT) AS records,
  CAST(sum(w.revenue) AS DECIMAL(28,0)) AS revenue
FROM periods p JOIN weeks w ON w.title_jk = p.title_jk AND w.week >= p.valid_from AND (p.valid_to IS NULL OR w.week <= p.valid_to)
GROUP BY ALL
"""

FILMS_SHARING_A_TITLE_SQL = STAR_CTES.rstrip() + """,
gaps AS (
  SELECT title_jk, revenue_date, revenue_date - lag(revenue_date) OVER (PARTITION BY title_jk ORDER BY revenue_date) > 28 AS gap
  FROM (SELECT DISTINCT title_jk, revenue_date FROM silver_revenue)
),
numbered AS (
  SELECT title_jk, revenue_date, CAST(1 + count(*) FILTER (WHERE gap) OVER (PARTITION BY title_jk ORDER BY revenue_date) AS INT) AS run_no
  FROM gaps
),
runs AS (
  SELECT title_jk, run_no, min(revenue_date) AS first_date, max(revenue_date) AS last_date,
    CAST(count(*) AS BIGINT) AS records, CAST(sum(revenue) AS DECIMAL(28,0)) AS revenue
  FROM silver_revenue JOIN numbered USING (title_jk, revenue_date) GROUP BY 1, 2
)
SELECT r.*, coalesce(
  (SELECT first(imdb_id ORDER BY released_date DESC NULLS LAST, imdb_id) FROM silver_movies m
   WHERE m.title_jk = r.title_jk AND (released_date IS NULL OR released_date <= r.first_date)),
  (SELECT first(imdb_id ORDER BY released_date, imdb_id) FROM silver_movies m WHERE m.title_jk = r.title_jk)
) AS imdb_id
FROM runs r
"""

FEED_TO_GOLD_RECONCILIATION_SQL = STAR_CTES.rstrip() + """,
usable AS (
  SELECT *, upper(trim(title, ' ')) AS title_jk FROM accepted
  WHERE date IS NOT NULL AND title IS NOT NULL AND revenue IS NOT NULL
),
counted AS (
  SELECT title_jk, revenue FROM usable WHERE id IS NULL
  UNION ALL
  SELECT title_jk, revenue FROM (
    SELECT * FROM usable WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_id DESC, revenue DESC, title_jk) = 1)
),
corrected AS (SELECT title_jk, sum(revenue) AS revenue FROM counted GROUP BY 1),
silver AS (
  SELECT title_jk, count(*) AS n, sum(revenue) AS revenue,
    (SELECT count(*) FROM silver_movies m JOIN dim_movie d USING (imdb_id) WHERE m.title_jk = s.title_jk) AS each
  FROM silver_revenue s GROUP BY 1
),
compared AS (
  SELECT s.title_jk, CAST(n AS BIGINT) AS silver_records, CAST(s.revenue AS DECIMAL(28,0)) AS silver_revenue,
    CAST(coalesce(c.revenue, 0) AS DECIMAL(28,0)) AS corrected_revenue, CAST(each AS BIGINT) AS facts_per_row,
    CAST(s.revenue * each AS DECIMAL(38,0)) AS gold_revenue
  FROM silver s LEFT JOIN corrected c USING (title_jk)
)
SELECT *, CASE WHEN facts_per_row = 0 THEN 'no movie' WHEN facts_per_row > 1 THEN 'multiplied'
  WHEN gold_revenue <> corrected_revenue THEN 'repeated or corrected' ELSE 'none' END AS cause
FROM compared
"""

WEEKLY_CHART_SQL = GOLD_CTES + """,
weeks AS (
  SELECT CAST(date_trunc('week', full_date) AS DATE) AS week_start, imdb_id, sum(day_revenue) AS revenue FROM days GROUP BY 1, 2
),
placed AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY revenue DESC) AS place FROM weeks)
SELECT p.week_start, p.imdb_id, t.title, CAST(p.revenue AS DECIMAL(28,0)) AS revenue, CAST(p.place AS BIGINT) AS place,
  CAST(q.place AS BIGINT) AS last_place,
  CAST((SELECT count(*) FROM weeks w WHERE w.imdb_id = p.imdb_id AND w.week_start <= p.week_start) AS BIGINT) AS weeks,
  CAST((SELECT sum(revenue) FROM weeks w WHERE w.imdb_id = p.imdb_id AND w.week_start <= p.week_start) AS DECIMAL(28,0)) AS total_to_date
FROM placed p JOIN titles t USING (imdb_id)
LEFT JOIN placed q ON q.imdb_id = p.imdb_id AND q.week_start = p.week_start - 7
"""

ANSWER_FIELDS_OVER_TIME_SQL = STAR_CTES.replace("WITH", "WITH RECURSIVE", 1) + """,
answers AS (SELECT request_id, run_id, outcome, body, body IS NOT NULL AND json_valid(body) AS valid FROM classified),
nodes AS (
  SELECT a.request_id, t.id, t.parent, t.key, t.type FROM answers a, json_tree(CASE WHEN a.valid THEN a.body ELSE '0' END) t
  WHERE a.valid
),
walked AS (
  SELECT request_id, id, '$' AS path, type FROM nodes WHERE parent IS NULL
  UNION ALL
  SELECT n.request_id, n.id, w.path || CASE w.type WHEN 'ARRAY' THEN '[]' ELSE '.' || n.key END, n.type
  FROM walked w JOIN nodes n ON n.request_id = w.request_id AND n.parent = w.id
),
fields AS (
  SELECT DISTINCT request_id, path, CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
    WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS type FROM walked
  UNION ALL SELECT request_id, '$', 'invalid' FROM answers WHERE NOT valid
),
spans AS (
  SELECT outcome, path, type, count(*) AS answers, min(run_id) AS first_run, max(run_id) AS last_run
  FROM fields JOIN answers USING (request_id) GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM answers a WHERE a.outcome = s.outcome AND a.run_id < s.first_run) AS earlier_answers,
  (SELECT count(*) FROM answers a WHERE a.outcome = s.outcome AND a.run_id > s.last_run) AS later_answers
FROM spans s
"""
