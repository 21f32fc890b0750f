"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from reelscope.plans.reviews_sql import decoded_media_id, local_date

STREAMING_SHORT_REVIEW_INGEST_SQL = f"""
SELECT review_id, {decoded_media_id()} AS media_id, content AS comment_detail, {local_date()} AS day
FROM (SELECT * FROM short_reviews QUALIFY row_number() OVER (PARTITION BY _id) = 1)
WHERE ctime IS NOT NULL
"""

STREAMING_HOURLY_REVIEW_COUNTS_SQL = f"""
SELECT media_id, window_start, CAST(count(*) AS BIGINT) AS reviews FROM (
  SELECT {decoded_media_id()} AS media_id, CAST(ctime AS BIGINT) - (CAST(ctime AS BIGINT) % 3600) AS window_start
  FROM (SELECT DISTINCT ON (_id) * FROM short_reviews) WHERE ctime IS NOT NULL)
WHERE media_id IS NOT NULL GROUP BY 1, 2
"""

STREAMING_REVIEW_EDITS_SQL = """WITH v AS (
  SELECT _id, NULL AS batch_id, NULL AS fetched_at, comment_detail AS text, 0 AS again FROM review_bodies
  UNION SELECT _id, batch_id, fetched_at, comment_detail, 1 FROM body_recrawls),
o AS (SELECT *, lag(text) OVER w AS before, row_number() OVER w AS place FROM v
      WINDOW w AS (PARTITION BY _id ORDER BY again, fetched_at, batch_id))
SELECT _id, batch_id, fetched_at,
       CASE WHEN place = 1 THEN 'new' WHEN text IS NULL THEN 'withdrawn' WHEN before IS NULL THEN 'restored'
            WHEN starts_with(text, before) THEN 'extended' ELSE 'rewritten' END AS change
FROM o WHERE again = 1 AND (place = 1 OR text IS DISTINCT FROM before)"""
