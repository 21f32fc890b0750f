"""Reference SQL (DuckDB dialect) for the history of listed seasons, used by the tests."""

SEASON_HISTORY_SQL = """WITH l AS (
  SELECT 'stream' AS source, CAST(season_id AS VARCHAR) AS season_id, title, region, types, create_date FROM catalog_stream
  UNION SELECT 'portal', season_id, title, region, types, create_date FROM catalog_portal
  UNION SELECT 'video', season_id, title, NULL, types, create_date FROM catalog_video
  UNION SELECT 'ratings', CAST(season_id AS VARCHAR), name, region, types, create_date FROM catalog_ratings),
d AS (SELECT source, create_date, row_number() OVER (PARTITION BY source ORDER BY create_date) AS place,
             max(create_date) OVER (PARTITION BY source) AS latest
      FROM (SELECT DISTINCT source, create_date FROM l)),
runs AS (SELECT l.*, latest, place - row_number() OVER (
           PARTITION BY source, season_id, title, region, types ORDER BY create_date) AS run
         FROM l JOIN d USING (source, create_date))
SELECT source, season_id, title, region, types, min(create_date) AS valid_from,
       CASE WHEN max(create_date) < latest THEN max(create_date) END AS valid_to
FROM runs GROUP BY source, season_id, title, region, types, run, latest"""
