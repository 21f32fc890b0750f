"""Reference SQL (DuckDB dialect) for the catalogue jobs, used by the tests.

The run day is the newest ``create_date`` of the sources each job reads.
Fragments for the normalised title and the inferred season are spliced in
when the module loads; DuckDB lets a select list reuse earlier aliases.
"""

_DIGIT = "第[0-9]+季"
_HAN = r"第\p{Han}+季"
_UNITS = ["千", "百", "十", ""]


def _numeral(p: str) -> str:
    parts = []
    for g, gunit in enumerate(["亿", "万", ""]):
        for i, unit in enumerate(_UNITS):
            d = f"substr({p}, {4 * g + i + 1}, 1)"
            parts.append(f"(CASE WHEN {d} = '0' THEN '零' ELSE "
                         f"translate({d}, '0123456789', '零一二三四五六七八九') || '{unit}' END)")
        if gunit:
            parts.append(f"(CASE WHEN substr({p}, {4 * g + 1}, 4) <> '0000' THEN '{gunit}' ELSE '' END)")
    raw = " || ".join(parts)
    x = f"regexp_replace({raw}, '零+', '零', 'g')"
    x = f"regexp_replace({x}, '零([万亿])', '\\1', 'g')"
    x = f"regexp_replace({x}, '^零+|零+$', '', 'g')"
    return f"regexp_replace({x}, '^一十', '十')"


def normalized(src: str, col: str, out: str = "real_title") -> str:
    """``SELECT <out>, <src columns>`` with ``out`` the normalised ``col``."""
    return f"""(SELECT * EXCLUDE (__m, __d, __s, __p, __num) FROM (
  SELECT CASE WHEN __m <> '' AND __num IS NOT NULL THEN replace({col}, __m, '第' || __num || '季')
              ELSE {col} END AS {out}, * FROM (
    SELECT *, regexp_extract({col}, '{_DIGIT}', 0) AS __m,
           regexp_extract(__m, '[0-9]+', 0) AS __d,
           CASE WHEN ltrim(__d, '0') = '' THEN '0' ELSE ltrim(__d, '0') END AS __s,
           lpad(__s, 12, '0') AS __p,
           CASE WHEN length(__s) > 12 THEN NULL WHEN __s = '0' THEN '零'
                ELSE {_numeral('__p')} END AS __num
    FROM {src})))"""


def inferred(name: str = "name", alias: str = "alias") -> str:
    han = f"regexp_extract({alias}, '{_HAN}', 0)"
    dig = f"regexp_extract({alias}, '{_DIGIT}', 0)"
    return f"""(CASE WHEN {alias} IS NULL OR {alias} = ''
            OR regexp_matches({name}, '{_HAN}') OR regexp_matches({name}, '{_DIGIT}') THEN {name}
       WHEN {han} <> '' THEN {name} || ' ' || {han}
       WHEN {dig} <> '' THEN {name} || ' ' || {dig}
       ELSE {name} END)"""


def _day(*tables: str) -> str:
    return "(SELECT max(d) FROM (" + " UNION ALL ".join(
        f"SELECT max(create_date) AS d FROM {t}" for t in tables) + "))"


_ALL = ("catalog_stream", "catalog_portal", "catalog_video", "catalog_ratings")


def _stream(day: str) -> str:
    return f"""(SELECT s.* FROM (SELECT * FROM catalog_stream WHERE create_date = {day}) s
  JOIN (SELECT title, min(season_id) AS season_id FROM catalog_stream
        WHERE create_date = {day} GROUP BY title) w
    ON s.title = w.title AND s.season_id = w.season_id)"""


def _portal(day: str) -> str:
    base = (f"(SELECT * FROM catalog_portal WHERE create_date = {day} "
            f"AND region IS NOT NULL AND views IS NOT NULL)")
    return f"""(SELECT s.* FROM {base} s
  JOIN (SELECT title, max(id) AS id FROM {base} GROUP BY title) w
    ON s.title = w.title AND s.id = w.id)"""


def _video(day: str) -> str:
    return f"(SELECT * FROM catalog_video WHERE create_date = {day} AND title IS NOT NULL)"


def _ratings(day: str) -> str:
    base = normalized(f"(SELECT *, {inferred()} AS __inferred FROM catalog_ratings "
                      f"WHERE create_date = {day} AND rating_value IS NOT NULL)", "__inferred")
    return f"""(SELECT * EXCLUDE (__inferred) FROM (
  SELECT s.* FROM {base} s
  JOIN (SELECT real_title, max(season_id) AS season_id FROM {base} GROUP BY real_title) w
    ON s.real_title = w.real_title AND s.season_id = w.season_id))"""


def _clean_ctes(day: str) -> str:
    return f"""s AS (SELECT * FROM {normalized(_stream(day), 'title')}),
p AS (SELECT * FROM {normalized(_portal(day), 'title')}),
v AS (SELECT * FROM {normalized(_video(day), 'title')}),
r AS (SELECT * FROM {_ratings(day)}),
spine AS (SELECT real_title AS title FROM r UNION SELECT real_title FROM s
          UNION SELECT real_title FROM p UNION SELECT real_title FROM v)"""


STREAM_CATALOG_SURVIVORS_SQL = f"SELECT * FROM {normalized(_stream(_day('catalog_stream')), 'title')}"
PORTAL_CATALOG_SURVIVORS_SQL = f"SELECT * FROM {normalized(_portal(_day('catalog_portal')), 'title')}"
RATING_CATALOG_SURVIVORS_SQL = f"SELECT * FROM {_ratings(_day('catalog_ratings'))}"

SEASON_INFERRED_TITLES_SQL = f"""
SELECT season_id, create_date, name, alias, {inferred()} AS inferred FROM catalog_ratings
"""

NORMALIZED_TITLES_SQL = f"""
SELECT title, real_title AS normalized FROM {normalized(
    "(SELECT title FROM catalog_stream UNION SELECT title FROM catalog_portal "
    "UNION SELECT title FROM catalog_video UNION SELECT name FROM catalog_ratings)", 'title')}
WHERE title IS NOT NULL
"""

CATALOG_TITLES_SQL = f"WITH {_clean_ctes(_day(*_ALL))} SELECT title FROM spine"

MERGE_CATALOGS_SQL = f"""
WITH {_clean_ctes(_day(*_ALL))}
SELECT spine.title, r.season_id AS ratings_season_id, r.region AS ratings_region, r.duration,
       r.lang, r.rating_count, r.rating_value, r.date_published,
       s.media_id, s.is_started, s.is_finish, s.total_ep, s.status, s.danmakus,
       s.views AS stream_views, s.favorites, s.score AS stream_score, s.count, s.can_watch,
       s.region AS stream_region,
       p.season_id AS portal_season_id, p.region AS portal_region, p.pub_year,
       p.score AS portal_score, p.mark_v, p.views AS portal_views,
       p.update_info AS portal_update_info,
       v.season_id AS video_season_id, v.pub_web, v.update_info AS video_update_info,
       v.screen_time, v.score AS video_score
FROM spine
LEFT JOIN r ON r.real_title = spine.title
LEFT JOIN s ON s.real_title = spine.title
LEFT JOIN p ON p.real_title = spine.title
LEFT JOIN v ON v.real_title = spine.title
"""


def _objects(col: str = "types") -> str:
    return (f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'ARRAY' "
            f"THEN list_transform(CAST(json_extract({col}, '$[*]') AS JSON[]), "
            f"lambda o: json_extract_string(o, '$.name')) END)")


def _strings(col: str = "types") -> str:
    return (f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'ARRAY' "
            f"THEN json_extract_string({col}, '$[*]') END)")


def _slashes(col: str = "types") -> str:
    return f"list_filter(string_split({col}, '/'), lambda x: x <> '')"


_GENRES = f"""g AS (
  SELECT real_title AS title, unnest({_objects()}) AS types FROM s
  UNION SELECT real_title, unnest({_strings()}) FROM p
  UNION SELECT real_title, unnest({_slashes()}) FROM v
  UNION SELECT real_title, unnest({_strings()}) FROM r)"""

CATALOG_GENRES_SQL = f"WITH {_clean_ctes(_day(*_ALL))}, {_GENRES} SELECT title, types FROM g"

GENRE_TITLE_COUNTS_SQL = f"""
WITH {_clean_ctes(_day(*_ALL))}, {_GENRES}
SELECT types AS genre, CAST(count(DISTINCT title) AS BIGINT) AS titles
FROM g WHERE types IS NOT NULL GROUP BY types
"""

TITLE_SOURCE_COVERAGE_SQL = f"""
WITH {_clean_ctes(_day(*_ALL))}
SELECT title,
       title IN (SELECT real_title FROM s) AS in_stream,
       title IN (SELECT real_title FROM p) AS in_portal,
       title IN (SELECT real_title FROM v) AS in_video,
       title IN (SELECT real_title FROM r) AS in_ratings,
       CAST((title IN (SELECT real_title FROM s))::INT + (title IN (SELECT real_title FROM p))::INT
          + (title IN (SELECT real_title FROM v))::INT + (title IN (SELECT real_title FROM r))::INT
          AS INTEGER) AS n_sources
FROM spine
"""

CATALOG_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, title, views
FROM catalog_portal WHERE create_date = {_day('catalog_portal')}
ORDER BY views DESC NULLS LAST, id LIMIT 20
"""

STREAM_GENRES_SQL = f"SELECT DISTINCT season_id, unnest({_objects()}) AS genre FROM catalog_stream"
PORTAL_GENRES_SQL = f"SELECT DISTINCT id, unnest({_strings()}) AS genre FROM catalog_portal"
VIDEO_GENRES_SQL = f"SELECT DISTINCT season_id, unnest({_slashes()}) AS genre FROM catalog_video"
RATING_SITE_GENRES_SQL = f"SELECT DISTINCT season_id, unnest({_strings()}) AS genre FROM catalog_ratings"

CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH d AS (SELECT {_day('catalog_stream')} AS d),
a AS (SELECT DISTINCT season_id FROM catalog_stream, d WHERE create_date = d.d),
b AS (SELECT DISTINCT season_id FROM catalog_stream, d WHERE create_date = d.d - 1)
SELECT season_id, 'added' AS change FROM a WHERE season_id NOT IN (SELECT season_id FROM b)
UNION ALL
SELECT season_id, 'removed' FROM b WHERE season_id NOT IN (SELECT season_id FROM a)
"""

TITLE_VIEWS_GROWTH_SQL = """
SELECT season_id, create_date, views,
       lag(create_date) OVER w AS prev_date, lag(views) OVER w AS prev_views,
       views - lag(views) OVER w AS delta
FROM (SELECT season_id, create_date, max(views) AS views FROM catalog_stream
      GROUP BY season_id, create_date)
WINDOW w AS (PARTITION BY season_id ORDER BY create_date)
"""
