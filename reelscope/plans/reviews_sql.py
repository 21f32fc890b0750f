"""Reference SQL (DuckDB dialect) for the review-load jobs, used by the tests
to check the Spark plans on the same tables. Views carry the table names.

Shared fragments are spliced into each statement when the module loads.
"""

# Unicode White_Space characters as an RE2 class body.
_WS = r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def parsed_id(col: str) -> str:
    t = f"regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def decoded_media_id(doc_id: str = "_id", review_id: str = "review_id") -> str:
    rest = f"left({doc_id}, CAST(length({doc_id}) - length(CAST({review_id} AS VARCHAR)) AS INTEGER))"
    return (f"(CASE WHEN {review_id} IS NOT NULL AND length({doc_id}) > length(CAST({review_id} AS VARCHAR)) "
            f"AND regexp_full_match({rest}, '[0-9]+') THEN TRY_CAST({rest} AS BIGINT) END)")


def local_epoch_day(ctime: str = "ctime") -> str:
    return f"CAST(floor((CAST({ctime} AS BIGINT) + 28800) / 86400.0) AS BIGINT)"


def local_date(ctime: str = "ctime") -> str:
    return f"(DATE '1970-01-01' + CAST({local_epoch_day(ctime)} AS INTEGER))"


def blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '[{_WS}]*'))"


# Newest local epoch day of a table: the replay run date D.
def _run_day(table: str) -> str:
    return f"(SELECT {local_epoch_day('max(ctime)')} FROM {table})"


INGEST_LONG_REVIEWS_SQL = f"""
WITH d AS (SELECT {_run_day('review_summaries')} AS run_day),
ids AS (
  SELECT DISTINCT {parsed_id('_id')} AS k FROM review_summaries, d
  WHERE CAST(ctime AS BIGINT) * 1000 >= ((run_day - 1) * 86400 - 28800) * 1000
    AND CAST(ctime AS BIGINT) * 1000 < (run_day * 86400 - 28800) * 1000)
SELECT review_id, {parsed_id('media_id')} AS media_id, comment_detail,
       (DATE '1970-01-01' + CAST((SELECT run_day FROM d) - 1 AS INTEGER)) AS day
FROM review_bodies
WHERE {parsed_id('_id')} IN (SELECT k FROM ids WHERE k IS NOT NULL)
"""

INGEST_SHORT_REVIEWS_SQL = f"""
WITH d AS (SELECT {_run_day('short_reviews')} AS run_day)
SELECT review_id, {decoded_media_id()} AS media_id, content AS comment_detail,
       (DATE '1970-01-01' + CAST(run_day - 1 AS INTEGER)) AS day
FROM short_reviews, d
WHERE CAST(ctime AS BIGINT) * 1000 >= ((run_day - 1) * 86400 - 28800) * 1000
  AND CAST(ctime AS BIGINT) * 1000 < (run_day * 86400 - 28800) * 1000
"""

NEW_LONG_REVIEW_IDS_SQL = f"""
WITH d AS (SELECT {_run_day('review_summaries')} AS run_day)
SELECT DISTINCT {parsed_id('_id')} AS review_id FROM review_summaries, d
WHERE CAST(ctime AS BIGINT) * 1000 >= ((run_day - 1) * 86400 - 28800) * 1000
  AND {parsed_id('_id')} IS NOT NULL
"""

ORPHAN_REVIEW_BODIES_SQL = f"""
SELECT _id, review_id, media_id FROM review_bodies b
WHERE {parsed_id('b._id')} IS NULL
   OR {parsed_id('b._id')} NOT IN (SELECT {parsed_id('_id')} FROM review_summaries
                                   WHERE {parsed_id('_id')} IS NOT NULL)
"""

SHORT_REVIEW_MEDIA_IDS_SQL = f"""
SELECT _id, review_id, {decoded_media_id()} AS media_id FROM short_reviews
"""

REVIEW_LOCAL_DAY_START_SQL = f"""
SELECT _id, ctime,
       ({local_epoch_day()} * 86400 - 28800) * 1000 AS day_start_ms,
       ({local_epoch_day()} * 86400 - 28800) * 1000 - 86400000 AS prev_day_start_ms,
       {local_date()} AS local_day
FROM short_reviews WHERE ctime IS NOT NULL
"""

_LONG_BY_DAY = f"""
  SELECT b.review_id, {parsed_id('b.media_id')} AS media_id, b.comment_detail, s.day
  FROM review_bodies b
  JOIN (SELECT DISTINCT {parsed_id('_id')} AS k, {local_date()} AS day
        FROM review_summaries WHERE ctime IS NOT NULL) s
    ON s.k = {parsed_id('b._id')}
"""

REVIEW_PARTITION_COUNTS_SQL = f"""
SELECT 'long' AS kind, day, CAST(count(*) AS BIGINT) AS rows FROM ({_LONG_BY_DAY}) GROUP BY day
UNION ALL
SELECT 'short' AS kind, {local_date()} AS day, CAST(count(*) AS BIGINT) AS rows
FROM short_reviews WHERE ctime IS NOT NULL GROUP BY 2
"""

REVIEW_BACKFILL_SQL = f"""
WITH r AS (
  SELECT min(x) AS lo, max(x) AS hi FROM (
    SELECT {local_date()} AS x FROM short_reviews WHERE ctime IS NOT NULL
    UNION ALL SELECT {local_date()} FROM review_summaries WHERE ctime IS NOT NULL))
SELECT 'long' AS kind, l.* FROM ({_LONG_BY_DAY}) l, r WHERE l.day BETWEEN r.lo AND r.hi
UNION ALL
SELECT 'short' AS kind, review_id, {decoded_media_id()} AS media_id, content AS comment_detail,
       {local_date()} AS day
FROM short_reviews, r WHERE ctime IS NOT NULL AND {local_date()} BETWEEN r.lo AND r.hi
"""

REVIEW_BACKFILL_LONG_ONLY_SQL = f"""
WITH newest AS (
  SELECT _id, review_id, media_id, comment_detail FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, batch_id DESC) AS n
    FROM body_recrawls) WHERE n = 1),
bodies AS (
  SELECT * FROM newest
  UNION ALL
  SELECT _id, review_id, media_id, comment_detail FROM review_bodies
  WHERE _id NOT IN (SELECT _id FROM newest))
SELECT b.review_id, {parsed_id('b.media_id')} AS media_id, b.comment_detail, s.day
FROM bodies b
JOIN (SELECT DISTINCT {parsed_id('_id')} AS k, {local_date()} AS day
      FROM review_summaries WHERE ctime IS NOT NULL) s ON s.k = {parsed_id('b._id')}
"""

EXPORT_REVIEW_PARTITION_SQL = f"""
WITH d AS (SELECT {_run_day('short_reviews')} - 1 AS day_n)
SELECT review_id, {decoded_media_id()} AS media_id, content AS comment_detail,
       (DATE '1970-01-01' + CAST(day_n AS INTEGER)) AS day
FROM short_reviews, d WHERE ctime IS NOT NULL AND {local_epoch_day()} = day_n
"""

REVIEW_UPSERT_SQL = f"""
SELECT review_id, _id, {decoded_media_id()} AS media_id, ctime, content AS comment_detail,
       fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                   ORDER BY fetched_at DESC, _id DESC) AS rn
      FROM short_reviews) WHERE rn = 1
"""

REVIEW_QUALITY_REPORT_SQL = f"""
WITH sk AS (SELECT DISTINCT {parsed_id('_id')} AS k FROM review_summaries),
     bk AS (SELECT DISTINCT {parsed_id('_id')} AS k FROM review_bodies),
     s AS (SELECT {parsed_id('_id')} AS k, * FROM review_summaries),
     b AS (SELECT {parsed_id('_id')} AS k, * FROM review_bodies)
SELECT 'review_summaries' AS "table", 'bad_id' AS "check",
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS rows FROM s
UNION ALL SELECT 'review_summaries', 'null_ctime', CAST(count(*) FILTER (WHERE ctime IS NULL) AS BIGINT) FROM s
UNION ALL SELECT 'review_summaries', 'no_body',
       CAST(count(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT k FROM bk WHERE k IS NOT NULL)) AS BIGINT) FROM s
UNION ALL SELECT 'review_bodies', 'bad_id', CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) FROM b
UNION ALL SELECT 'review_bodies', 'blank_text', CAST(count(*) FILTER (WHERE {blank('comment_detail')}) AS BIGINT) FROM b
UNION ALL SELECT 'review_bodies', 'bad_media_id', CAST(count(*) FILTER (WHERE {parsed_id('media_id')} IS NULL) AS BIGINT) FROM b
UNION ALL SELECT 'review_bodies', 'no_summary',
       CAST(count(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT k FROM sk WHERE k IS NOT NULL)) AS BIGINT) FROM b
UNION ALL SELECT 'short_reviews', 'null_ctime', CAST(count(*) FILTER (WHERE ctime IS NULL) AS BIGINT) FROM short_reviews
UNION ALL SELECT 'short_reviews', 'blank_text', CAST(count(*) FILTER (WHERE {blank('content')}) AS BIGINT) FROM short_reviews
UNION ALL SELECT 'short_reviews', 'bad_media_id', CAST(count(*) FILTER (WHERE {decoded_media_id()} IS NULL) AS BIGINT) FROM short_reviews
UNION ALL SELECT 'short_reviews', 'suffix_mismatch',
       CAST(count(*) FILTER (WHERE review_id IS NULL OR NOT suffix(_id, CAST(review_id AS VARCHAR))) AS BIGINT) FROM short_reviews
"""

QUARANTINED_REVIEWS_SQL = f"""
SELECT _id, review_id, 'null_ctime' AS reason FROM short_reviews WHERE ctime IS NULL
UNION ALL SELECT _id, review_id, 'blank_content' FROM short_reviews WHERE {blank('content')}
UNION ALL SELECT _id, review_id, 'bad_media_id' FROM short_reviews WHERE {decoded_media_id()} IS NULL
UNION ALL SELECT _id, review_id, 'suffix_mismatch' FROM short_reviews
  WHERE review_id IS NULL OR NOT suffix(_id, CAST(review_id AS VARCHAR))
"""

LATE_SHORT_REVIEWS_SQL = """
SELECT _id, review_id, CAST(floor(epoch(fetched_at)) AS BIGINT) - ctime AS delay_seconds
FROM short_reviews
WHERE ctime IS NOT NULL AND CAST(floor(epoch(fetched_at)) AS BIGINT) - ctime > 86400
"""
