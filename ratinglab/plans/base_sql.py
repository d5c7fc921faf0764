"""DuckDB statements of the shared derived tables, used to check the Spark jobs.

Each fragment is a list of ``name AS (...)`` common table expressions over the
stored tables ``ratings`` and ``movies``. The query modules prepend them to
their own statements. They state the same rules as the Spark code in the
plainest way: window functions over whole groups, exact sorts.
"""

VALID_RATING_LIST = "(0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"

USABLE_CTES = f"""
usable AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, movie_id
      ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE rating IN {VALID_RATING_LIST}) AS r
  WHERE rn = 1
)"""

SPLIT_CTES = (
    USABLE_CTES
    + """,
quartiles AS (
  SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS qs FROM usable
),
enriched AS (
  SELECT u.user_id, u.movie_id, u.rating, u.rated_at, m.title, m.genres
  FROM usable u LEFT JOIN movies m ON u.movie_id = m.movie_id
),
stratified AS (
  SELECT e.*, CAST(len(list_distinct(list_filter(q.qs, lambda x: e.rating > x))) AS INTEGER) AS stratum
  FROM enriched e, quartiles q
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY stratum
                       ORDER BY md5('1:' || user_id || ':' || movie_id)) AS pos,
    count(*) OVER (PARTITION BY stratum) AS stratum_n
  FROM stratified
),
flagged AS (
  SELECT * EXCLUDE (pos, stratum_n), pos <= ceil(stratum_n * 0.1) AS held_out FROM ranked
),
seen_users AS (SELECT DISTINCT user_id FROM flagged WHERE NOT held_out),
seen_movies AS (SELECT DISTINCT movie_id FROM flagged WHERE NOT held_out),
split_rows AS (
  SELECT f.*,
    f.user_id IN (SELECT user_id FROM seen_users) AS user_seen,
    f.movie_id IN (SELECT movie_id FROM seen_movies) AS movie_seen
  FROM flagged f
),
split AS (
  SELECT user_id, movie_id, rating, rated_at, title, genres, stratum, held_out,
    CASE WHEN held_out AND user_seen AND movie_seen THEN 'validation' ELSE 'train' END AS split,
    CASE WHEN held_out AND NOT user_seen AND NOT movie_seen THEN 'both'
         WHEN held_out AND NOT user_seen THEN 'user'
         WHEN held_out AND NOT movie_seen THEN 'movie' END AS cold_reason
  FROM split_rows
),
train AS (SELECT * FROM split WHERE split = 'train'),
validation AS (SELECT * FROM split WHERE split = 'validation'),
exploded AS (
  SELECT user_id, movie_id, rating, split, genres,
    unnest(string_split(coalesce(genres, '(no genres listed)'), '|')) AS genre
  FROM split
),
etrain AS (SELECT * FROM exploded WHERE split = 'train'),
evalid AS (SELECT * FROM exploded WHERE split = 'validation'),
titles AS (
  SELECT movie_id,
    CASE WHEN regexp_matches(t, '(?s)^(.*)[\\s\\v\\pZ\\x{85}]\\(([0-9]+)\\)')
         THEN regexp_extract(t, '(?s)^(.*)[\\s\\v\\pZ\\x{85}]\\(([0-9]+)\\)', 1) END AS title,
    CASE WHEN regexp_matches(t, '(?s)^(.*)[\\s\\v\\pZ\\x{85}]\\(([0-9]+)\\)')
         THEN TRY_CAST(regexp_extract(t, '(?s)^(.*)[\\s\\v\\pZ\\x{85}]\\(([0-9]+)\\)', 2) AS INTEGER) END
         AS premier_year
  FROM (SELECT movie_id,
          regexp_replace(title, '^[\\s\\v\\pZ\\x{85}]+|[\\s\\v\\pZ\\x{85}]+$', '', 'g') AS t
        FROM movies) AS m
),
tidy AS (
  SELECT s.user_id, s.movie_id, s.rating,
    CAST(year(make_date(1970, 1, 1) + CAST(floor(s.rated_at / 86400) AS INTEGER)) AS INTEGER) AS rate_year,
    t.title, t.premier_year, s.genres, s.split
  FROM split s LEFT JOIN titles t ON s.movie_id = t.movie_id
),
mu AS (SELECT avg(rating) AS mu FROM etrain),
movie_fx AS (
  SELECT movie_id, avg(rating - (SELECT mu FROM mu)) AS b_i, count(*) AS n FROM etrain GROUP BY movie_id
),
user_fx AS (
  SELECT e.user_id, avg(e.rating - (SELECT mu FROM mu) - m.b_i) AS b_u, count(*) AS n
  FROM etrain e JOIN movie_fx m ON e.movie_id = m.movie_id GROUP BY e.user_id
),
genre_fx AS (
  SELECT e.genre, avg(e.rating - (SELECT mu FROM mu) - m.b_i - u.b_u) AS b_g, count(*) AS n
  FROM etrain e JOIN movie_fx m ON e.movie_id = m.movie_id JOIN user_fx u ON e.user_id = u.user_id
  GROUP BY e.genre
)"""
)


def with_ctes(ctes: str, body: str) -> str:
    """A full statement: the shared tables followed by the query body."""
    return "WITH " + ctes.strip() + "\n" + body.strip()
