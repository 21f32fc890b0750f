"""Reference SQL (DuckDB dialect) for groups of coordinated raters, used by the tests."""

COORDINATED_RATERS_SQL = """WITH RECURSIVE
r AS (SELECT DISTINCT media_id, mid, score, CAST(floor((ctime + 28800) / 86400) AS BIGINT) AS day
      FROM review_scores WHERE media_id IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL),
n AS (SELECT mid, count(DISTINCT media_id) AS n FROM r GROUP BY mid),
agreed AS (SELECT DISTINCT a.mid, b.mid AS partner, a.media_id
           FROM r a JOIN r b ON a.media_id = b.media_id AND a.day = b.day AND a.score = b.score AND a.mid <> b.mid),
links AS (SELECT g.mid, g.partner FROM (SELECT mid, partner, count(*) AS agreed FROM agreed GROUP BY ALL) g
          JOIN n x ON x.mid = g.mid JOIN n y ON y.mid = g.partner
          WHERE g.agreed >= 2 AND 4 * g.agreed >= greatest(x.n, y.n)),
reach AS (SELECT mid, partner AS other FROM links
          UNION SELECT reach.mid, links.partner FROM reach JOIN links ON links.mid = reach.other)
SELECT l.mid, (SELECT min(other) FROM reach WHERE reach.mid = l.mid) AS group_id,
       count(DISTINCT l.partner) AS partners, count(DISTINCT a.media_id) AS items
FROM links l JOIN agreed a USING (mid, partner) GROUP BY l.mid"""
