"""Reference SQL (DuckDB dialect) for the layer tables and the reports built on them.

These statements restate, in plain SQL over the recorded inputs registered as views
(``landed_files``, ``revenue_records``, ``lookup_log``), what each job returns. Tests run
them in DuckDB and compare the results with the Spark plans row for row. Every statement
starts with the shared ``STAR_CTES`` chain: typed bronze revenue, classified answers
with the per-worker stop rule, silver, and the gold star as one refresh into empty
tables would leave it.
"""

STAR_CTES = r"""
WITH
loaded AS (SELECT max(modified_at) AS run_at FROM landed_files),
feed AS (
  SELECT r.file_id, f.path AS source_file, f.modified_at,
    r.id AS raw_id, r.date AS raw_date, r.title AS raw_title, r.revenue AS raw_revenue,
    r.theaters AS raw_theaters, r.distributor AS raw_distributor,
    CASE WHEN r.id IN ('', 'NULL', 'null') THEN NULL ELSE r.id END AS id,
    CASE WHEN r.date IN ('', 'NULL', 'null') THEN NULL ELSE r.date END AS date,
    CASE WHEN r.title IN ('', 'NULL', 'null') THEN NULL ELSE r.title END AS title,
    CASE WHEN r.revenue IN ('', 'NULL', 'null') THEN NULL ELSE r.revenue END AS revenue,
    CASE WHEN r.theaters IN ('', 'NULL', 'null') THEN NULL ELSE r.theaters END AS theaters,
    CASE WHEN r.distributor IN ('', 'NULL', 'null') THEN NULL ELSE r.distributor END AS distributor
  FROM revenue_records r JOIN landed_files f ON r.file_id = f.file_id
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS t_date,
    CASE WHEN regexp_full_match(revenue, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(revenue AS DECIMAL(18,0)) END AS t_revenue,
    CASE WHEN regexp_full_match(theaters, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(theaters AS DECIMAL(10,0)) END AS t_theaters
  FROM feed
),
judged AS (
  SELECT *, concat_ws(',',
      CASE WHEN date IS NOT NULL AND t_date IS NULL THEN 'date' END,
      CASE WHEN revenue IS NOT NULL AND t_revenue IS NULL THEN 'revenue' END,
      CASE WHEN theaters IS NOT NULL AND t_theaters IS NULL THEN 'theaters' END) AS reason
  FROM typed
),
accepted AS (
  SELECT file_id, modified_at, id, t_date AS date, title, t_revenue AS revenue,
         t_theaters AS theaters, distributor, source_file
  FROM judged WHERE reason = ''
),
bronze_revenue AS (
  SELECT id, date, title, revenue, theaters, distributor, source_file FROM accepted
),
log AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM lookup_log
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
),
classified AS (
  SELECT *,
    CASE
      WHEN status IN (401, 403, 429) THEN 'stopped'
      WHEN status IS NULL OR NOT coalesce(json_type(jbody) = 'OBJECT', false) THEN 'error'
      WHEN json_type(jbody, '$.Response') = 'VARCHAR'
           AND json_extract_string(jbody, '$.Response') = 'True' THEN 'hit'
      WHEN lower(coalesce(json_extract_string(jbody, '$.Error'), 'Unknown error')) LIKE '%limit%'
        OR lower(coalesce(json_extract_string(jbody, '$.Error'), 'Unknown error'))
           LIKE '%too many requests%' THEN 'quota'
      ELSE 'skipped'
    END AS outcome
  FROM log
),
stops AS (
  SELECT run_id, worker,
         min(CASE WHEN outcome IN ('stopped', 'quota', 'error') THEN seq END) AS stop_seq
  FROM classified GROUP BY run_id, worker
),
marked AS (
  SELECT c.*, (s.stop_seq IS NULL OR c.seq <= s.stop_seq) AS kept
  FROM classified c JOIN stops s ON c.run_id = s.run_id AND c.worker = s.worker
),
bronze_metadata AS (
  SELECT request_id, run_id, title, json_extract_string(body, '$.imdbID') AS imdb_id,
         body AS response
  FROM marked WHERE kept AND outcome = 'hit'
),
movie_answers AS (
  SELECT * FROM bronze_metadata
  WHERE json_extract_string(response, '$.Response') = 'True'
    AND json_extract_string(response, '$.imdbID') IS NOT NULL
),
silver_revenue AS (
  SELECT id, date AS revenue_date, trim(title, ' ') AS title,
         upper(trim(title, ' ')) AS title_jk, revenue, theaters,
         trim(distributor, ' ') AS distributor, (SELECT run_at FROM loaded) AS silver_loaded_at
  FROM bronze_revenue
  WHERE date IS NOT NULL AND title IS NOT NULL AND revenue IS NOT NULL
),
silver_movies AS (
  SELECT trim(title, ' ') AS title, upper(trim(title, ' ')) AS title_jk,
    json_extract_string(response, '$.Year') AS release_year,
    json_extract_string(response, '$.Rated') AS rated,
    CASE WHEN regexp_full_match(json_extract_string(response, '$.Released'),
                                '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
         THEN CAST(try_strptime(json_extract_string(response, '$.Released'), '%d %b %Y') AS DATE)
    END AS released_date,
    json_extract_string(response, '$.Runtime') AS runtime,
    json_extract_string(response, '$.Genre') AS genre,
    json_extract_string(response, '$.Director') AS director,
    json_extract_string(response, '$.Writer') AS writer,
    json_extract_string(response, '$.Actors') AS actors,
    json_extract_string(response, '$.Plot') AS plot,
    json_extract_string(response, '$.Language') AS language,
    json_extract_string(response, '$.Country') AS country,
    json_extract_string(response, '$.Awards') AS awards,
    json_extract_string(response, '$.Poster') AS poster_url,
    TRY_CAST(TRY_CAST(nullif(json_extract_string(response, '$.Metascore'), 'N/A')
                      AS DECIMAL(38,0)) AS BIGINT) AS metascore,
    TRY_CAST(nullif(json_extract_string(response, '$.imdbRating'), 'N/A')
             AS DECIMAL(3,1)) AS imdb_rating,
    TRY_CAST(TRY_CAST(nullif(replace(json_extract_string(response, '$.imdbVotes'), ',', ''), 'N/A')
                      AS DECIMAL(38,0)) AS BIGINT) AS imdb_votes,
    json_extract_string(response, '$.imdbID') AS imdb_id,
    json_extract_string(response, '$.Type') AS type,
    json_extract_string(response, '$.DVD') AS dvd,
    json_extract_string(response, '$.BoxOffice') AS box_office_raw,
    TRY_CAST(TRY_CAST(nullif(replace(replace(json_extract_string(response, '$.BoxOffice'), '$', ''),
                                     ',', ''), 'N/A') AS DECIMAL(38,0)) AS BIGINT) AS box_office,
    json_extract_string(response, '$.Production') AS production,
    json_extract_string(response, '$.Website') AS website,
    json_extract_string(response, '$.Response') AS api_response,
    (SELECT run_at FROM loaded) AS silver_loaded_at
  FROM movie_answers
),
rating_elements AS (
  SELECT json_extract_string(a.response, '$.imdbID') AS imdb_id,
         json_extract_string(a.response, '$.Title') AS title,
         json_extract_string(e.value, '$.Source') AS rating_source,
         json_extract_string(e.value, '$.Value') AS v
  FROM movie_answers a, json_each(json_extract(a.response, '$.Ratings')) e
  WHERE json_type(a.response, '$.Ratings') = 'ARRAY'
),
silver_ratings AS (
  SELECT imdb_id, title, rating_source, v AS rating_value_raw,
    CASE
      WHEN v LIKE '%/10' THEN TRY_CAST(TRY_CAST(left(v, length(v) - 3) AS DECIMAL(5,2)) * 10
                                       AS DECIMAL(5,2))
      WHEN v LIKE '%/100' THEN TRY_CAST(left(v, length(v) - 4) AS DECIMAL(5,2))
      ELSE TRY_CAST(replace(v, '%', '') AS DECIMAL(5,2))
    END AS rating_score_100,
    (SELECT run_at FROM loaded) AS silver_loaded_at
  FROM rating_elements
),
enriched AS (
  SELECT r.id, r.revenue_date, r.title, r.title_jk, r.revenue, r.theaters, r.distributor,
    m.imdb_id, m.release_year, m.rated, m.released_date, m.runtime, m.genre, m.director,
    m.writer, m.actors, m.plot, m.language, m.country, m.awards, m.poster_url, m.metascore,
    m.imdb_rating, m.imdb_votes, m.type, m.box_office_raw, m.box_office, m.api_response
  FROM silver_revenue r JOIN silver_movies m ON r.title_jk = m.title_jk
),
title_distributor AS (
  SELECT title_jk, min(distributor) AS distributor, count(DISTINCT distributor) AS names,
         count(*) AS records
  FROM silver_revenue GROUP BY title_jk
),
dim_movie AS (
  SELECT CAST(row_number() OVER (ORDER BY m.imdb_id, m.title, d.distributor NULLS LAST,
      m.release_year NULLS LAST, m.rated NULLS LAST, m.released_date NULLS LAST,
      m.runtime NULLS LAST, m.genre NULLS LAST, m.director NULLS LAST, m.actors NULLS LAST,
      m.language NULLS LAST, m.country NULLS LAST, m.metascore NULLS LAST,
      m.imdb_rating NULLS LAST, m.imdb_votes NULLS LAST, m.box_office NULLS LAST) AS BIGINT)
      AS movie_key,
    m.imdb_id, m.title, d.distributor, m.release_year, m.rated, m.released_date, m.runtime,
    m.genre, m.director, m.actors, m.language, m.country, m.metascore, m.imdb_rating,
    m.imdb_votes, m.box_office, (SELECT run_at FROM loaded) AS gold_loaded_at,
    (SELECT run_at FROM loaded) AS gold_updated_at
  FROM silver_movies m LEFT JOIN title_distributor d ON m.title_jk = d.title_jk
  WHERE m.imdb_id IS NOT NULL
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key,
    d AS full_date, CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
    CAST(month(d) AS BIGINT) AS month, strftime(d, '%b') AS month_name,
    CAST(day(d) AS BIGINT) AS day_of_month, CAST(dayofweek(d) AS BIGINT) AS day_of_week,
    strftime(d, '%a') AS day_name, CAST(weekofyear(d) AS BIGINT) AS week_of_year
  FROM (SELECT DISTINCT revenue_date AS d FROM enriched WHERE imdb_id IS NOT NULL)
),
fact AS (
  SELECT e.id AS revenue_id, dd.date_key, dm.movie_key, e.revenue, e.theaters,
         (SELECT run_at FROM loaded) AS gold_loaded_at
  FROM enriched e
  JOIN dim_date dd ON e.revenue_date = dd.full_date
  JOIN dim_movie dm ON e.imdb_id = dm.imdb_id
  WHERE e.imdb_id IS NOT NULL
),
ranking AS (
  SELECT CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank, *
  FROM (
    SELECT m.title, m.release_year, m.distributor, m.genre, m.director, m.imdb_rating,
      CAST(sum(f.revenue) AS DECIMAL(28,0)) AS total_revenue,
      CAST(sum(f.revenue) AS DOUBLE) / count(*) AS avg_daily_revenue,
      max(f.revenue) AS best_daily_revenue,
      CAST(count(DISTINCT f.date_key) AS BIGINT) AS days_in_data,
      CAST(sum(f.theaters) AS DOUBLE) / count(f.theaters) AS avg_theaters
    FROM fact f JOIN dim_movie m ON f.movie_key = m.movie_key
    GROUP BY m.title, m.release_year, m.distributor, m.genre, m.director, m.imdb_rating
  )
)
"""

LOAD_REVENUE_FILES_SQL = STAR_CTES + "SELECT * FROM bronze_revenue"

REJECTED_FEED_RECORDS_SQL = STAR_CTES + """
SELECT file_id, source_file, raw_id AS id, raw_date AS date, raw_title AS title,
       raw_revenue AS revenue, raw_theaters AS theaters, raw_distributor AS distributor, reason
FROM judged WHERE reason <> ''
"""

CLASSIFY_RESPONSES_SQL = STAR_CTES + """
SELECT request_id, run_id, worker, seq, title, outcome,
       CASE WHEN outcome IN ('quota', 'skipped') THEN json_extract_string(jbody, '$.Error') END
         AS error_text
FROM classified
"""

STOP_AT_QUOTA_SQL = STAR_CTES + """
SELECT request_id, run_id, worker, seq, title, outcome FROM marked WHERE kept
"""

STORE_LOOKUP_HITS_SQL = STAR_CTES + "SELECT * FROM bronze_metadata"

SUCCESSFUL_PAYLOADS_SQL = STAR_CTES + "SELECT * FROM movie_answers"

LOOKUP_SUMMARY_SQL = STAR_CTES + """
SELECT run_id,
  CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE kept AND outcome = 'hit') AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE kept AND outcome = 'skipped') AS BIGINT) AS skipped,
  CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS discarded,
  coalesce(arg_min(outcome, (requested_at, worker))
           FILTER (WHERE kept AND outcome IN ('stopped', 'quota', 'error')), 'completed')
    AS end_reason,
  CAST(count(DISTINCT worker) FILTER (WHERE kept AND outcome IN ('stopped', 'quota', 'error'))
       AS BIGINT) AS stopped_workers
FROM marked GROUP BY run_id
"""

PENDING_TITLES_SQL = STAR_CTES + """
SELECT title, upper(trim(title, ' ')) AS title_key, CAST(count(*) AS BIGINT) AS records
FROM bronze_revenue
WHERE title IS NOT NULL
  AND upper(trim(title, ' ')) NOT IN (SELECT upper(trim(title, ' ')) FROM bronze_metadata)
GROUP BY title
"""

SILVER_REVENUE_SQL = STAR_CTES + "SELECT * FROM silver_revenue"
SILVER_MOVIES_SQL = STAR_CTES + "SELECT * FROM silver_movies"
SILVER_RATINGS_SQL = STAR_CTES + "SELECT * FROM silver_ratings"
ENRICHED_REVENUE_SQL = STAR_CTES + "SELECT * FROM enriched"
DIM_MOVIE_SQL = STAR_CTES + "SELECT * FROM dim_movie"
DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"
FACT_DAILY_REVENUE_SQL = STAR_CTES + "SELECT * FROM fact"

MOVIE_RANKING_SQL = STAR_CTES + """
SELECT revenue_rank, title, release_year, distributor, genre, director, imdb_rating,
       total_revenue, avg_daily_revenue, best_daily_revenue, days_in_data, avg_theaters
FROM ranking
ORDER BY revenue_rank, title NULLS LAST, release_year NULLS LAST, distributor NULLS LAST,
         genre NULLS LAST, director NULLS LAST, imdb_rating NULLS LAST
"""

DISTRIBUTOR_PER_TITLE_SQL = STAR_CTES + """
SELECT title_jk, distributor, CAST(names AS BIGINT) AS names, CAST(records AS BIGINT) AS records
FROM title_distributor
"""

TOP_MOVIES_SQL = MOVIE_RANKING_SQL + " LIMIT 10"

RANKING_KPIS_SQL = STAR_CTES + """
SELECT CAST(count(*) AS BIGINT) AS movies,
  CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,0)) AS total_revenue,
  '$' || format('{:,}', CAST(coalesce(sum(total_revenue), 0) AS HUGEINT)) AS total_revenue_text,
  round(avg(CAST(imdb_rating AS DOUBLE)), 2) AS avg_imdb_rating
FROM ranking
"""

DISTRIBUTOR_OPTIONS_SQL = STAR_CTES + """
SELECT DISTINCT distributor FROM ranking WHERE distributor IS NOT NULL ORDER BY distributor
"""

REFRESH_ALL_SQL = STAR_CTES + """
SELECT 'bronze_revenue' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_revenue
UNION ALL SELECT 'bronze_metadata', count(*) FROM bronze_metadata
UNION ALL SELECT 'silver_revenue', count(*) FROM silver_revenue
UNION ALL SELECT 'silver_movies', count(*) FROM silver_movies
UNION ALL SELECT 'silver_ratings', count(*) FROM silver_ratings
UNION ALL SELECT 'dim_movie', count(*) FROM dim_movie
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_daily_revenue', count(*) FROM fact
"""

STAR_INTEGRITY_CHECK_SQL = STAR_CTES + """
SELECT check_name, CAST(value AS DECIMAL(38,0)) AS value FROM (
  SELECT 'fact_orphan_dates' AS check_name, (SELECT count(*) FROM fact
    WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = fact.date_key)) AS value
  UNION ALL SELECT 'fact_orphan_movies', (SELECT count(*) FROM fact
    WHERE NOT EXISTS (SELECT 1 FROM dim_movie m WHERE m.movie_key = fact.movie_key))
  UNION ALL SELECT 'repeated_movie_keys',
    (SELECT count(movie_key) - count(DISTINCT movie_key) FROM dim_movie)
  UNION ALL SELECT 'repeated_imdb_ids', (SELECT count(*) FROM (
    SELECT imdb_id FROM dim_movie WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) > 1))
  UNION ALL SELECT 'fact_minus_ranking_total',
    (SELECT coalesce(sum(revenue), 0) FROM fact) - (SELECT coalesce(sum(total_revenue), 0) FROM ranking)
)
"""

RETRACT_SUPERSEDED_FILES_SQL = STAR_CTES + """,
current_versions AS (
  SELECT arg_max(file_id, (modified_at, size_bytes, file_id)) AS file_id FROM landed_files GROUP BY path
),
usable AS (
  SELECT upper(trim(title, ' ')) AS title_jk, count(*) AS n, sum(revenue) AS revenue,
    count(*) FILTER (WHERE is_current) AS n_after, coalesce(sum(revenue) FILTER (WHERE is_current), 0) AS revenue_after
  FROM (SELECT *, file_id IN (SELECT file_id FROM current_versions) AS is_current FROM accepted)
  WHERE date IS NOT NULL AND title IS NOT NULL AND revenue IS NOT NULL
  GROUP BY 1
)
SELECT m.imdb_id,
  CAST(sum(n) AS BIGINT) AS facts_before, CAST(sum(n_after) AS BIGINT) AS facts_after,
  CAST(sum(revenue) AS DECIMAL(28,0)) AS revenue_before, CAST(sum(revenue_after) AS DECIMAL(28,0)) AS revenue_after
FROM usable u
JOIN silver_movies m ON m.title_jk = u.title_jk
JOIN dim_movie d ON d.imdb_id = m.imdb_id
GROUP BY m.imdb_id
"""
