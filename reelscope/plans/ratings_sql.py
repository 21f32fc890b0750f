"""Reference SQL (DuckDB dialect) for the deterministic rating jobs, used by
the tests. Learned (ALS) and approximate outputs have none."""

_R = """r AS (SELECT DISTINCT media_id, mid, score FROM review_scores
       WHERE media_id IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL)"""

DISTINCT_RATINGS_SQL = f"WITH {_R} SELECT * FROM r"

RATING_SPLIT_SQL = f"""WITH {_R}
SELECT media_id, mid, score,
  CASE WHEN ('0x' || substr(md5(CAST(media_id AS VARCHAR) || '|' || CAST(mid AS VARCHAR) || '|'
                                 || CAST(score AS VARCHAR) || '|42'), 1, 8))::BIGINT % 10000 < 2000
       THEN 'test' ELSE 'train' END AS split
FROM r"""

GLOBAL_MEAN_RMSE_SQL = f"""WITH {_R}
SELECT CAST(count(*) AS BIGINT) AS n, avg(score) AS mean_score,
       sqrt(avg((score - (SELECT avg(score) FROM r)) ^ 2)) AS rmse FROM r"""

ITEM_RATING_NEIGHBORS_SQL = f"""WITH {_R},
v AS (SELECT media_id, mid, avg(score) AS v FROM r GROUP BY 1, 2),
u AS (SELECT media_id, mid, v / sqrt(sum(v * v) OVER (PARTITION BY media_id)) AS u FROM v),
p AS (SELECT a.media_id, b.media_id AS compare_media_id, sum(a.u * b.u) AS cos_sim
      FROM u a JOIN u b ON a.mid = b.mid AND a.media_id <> b.media_id GROUP BY 1, 2
      HAVING sum(a.u * b.u) > 0)
SELECT media_id, CAST(rank AS INTEGER) AS rank, compare_media_id, cos_sim FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id
                               ORDER BY round(cos_sim, 9) DESC, compare_media_id) AS rank FROM p)
WHERE rank <= 10"""

MEDIA_REVIEW_STATS_SQL = """
SELECT media_id,
       CAST(count(DISTINCT review_id) FILTER (WHERE kind = 'long') AS BIGINT) AS n_long,
       CAST(count(DISTINCT review_id) FILTER (WHERE kind = 'short') AS BIGINT) AS n_short,
       CAST(count(DISTINCT mid) AS BIGINT) AS n_raters, avg(score) AS avg_score
FROM (SELECT DISTINCT * FROM review_scores) WHERE media_id IS NOT NULL GROUP BY media_id"""

TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, mid) AS INTEGER) AS rank, mid, reviews, avg_score
FROM (SELECT mid, CAST(count(*) AS BIGINT) AS reviews, avg(score) AS avg_score
      FROM (SELECT DISTINCT * FROM review_scores) WHERE mid IS NOT NULL GROUP BY mid)
ORDER BY reviews DESC, mid LIMIT 100"""

USER_REVIEW_SESSIONS_SQL = """
WITH d AS (SELECT mid, CAST(ctime AS BIGINT) AS t FROM (SELECT DISTINCT * FROM review_scores)
           WHERE mid IS NOT NULL AND ctime IS NOT NULL),
f AS (SELECT mid, t, CASE WHEN t - lag(t) OVER (PARTITION BY mid ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS s
      FROM d),
g AS (SELECT mid, t, sum(s) OVER (PARTITION BY mid ORDER BY t ROWS UNBOUNDED PRECEDING) AS g FROM f)
SELECT mid, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS reviews
FROM g GROUP BY mid, g"""
