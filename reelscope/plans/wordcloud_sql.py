"""Reference SQL (DuckDB dialect) for the word-cloud and text jobs, used by
the tests. Segmentation is expressed with regular expressions: an
alternation of the lexicon's Han words, longest first, matched left to
right, is the longest-match cut of a Han run."""

from reelscope.plans.reviews_sql import blank, decoded_media_id, local_date, parsed_id

_WS = r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Longest lexicon word handled by the reference cut.
_MAX_WORD = 8

_LEX = rf"""
lex AS (SELECT DISTINCT word, length(word) AS n FROM word_lexicon
        WHERE regexp_full_match(word, '\p{{Han}}{{2,{_MAX_WORD}}}')),
dropped AS (
  SELECT DISTINCT w FROM (
    SELECT word AS w FROM word_lexicon WHERE pos IS NULL OR pos IN ('w', 'ns', 'r', 'u', 'e')
    UNION SELECT regexp_replace(word, '^[{_WS}]+|[{_WS}]+$', '', 'g') FROM stop_words
    UNION SELECT 'r' UNION SELECT 'n'))"""


def _step_len(piece: str, pos: str) -> tuple[str, str]:
    """Joins and CASE giving the length of the longest lexicon word at ``pos``."""
    joins = " ".join(
        f"LEFT JOIN lex l{k} ON l{k}.n = {k} AND l{k}.word = substr({piece}, {pos}, {k})"
        for k in range(_MAX_WORD, 1, -1))
    case = "CASE " + " ".join(f"WHEN l{k}.word IS NOT NULL THEN {k}"
                              for k in range(_MAX_WORD, 1, -1)) + " ELSE 1 END"
    return joins, case


def _token_ctes(texts: str, keys: str) -> str:
    """CTEs ending in ``tok(tid, {keys}, ri, pi, pos, word)``: kept tokens in text order."""
    j0, c0 = _step_len("h.piece", "1")
    j1, c1 = _step_len("s.piece", "s.pos + s.len")
    kcols = ", ".join(f"t.{k.strip()}" for k in keys.split(",")) if keys else ""
    kp = (kcols + ", ") if kcols else ""
    return rf"""{_LEX},
tx AS (SELECT row_number() OVER () AS tid, * FROM {texts}),
runs AS (SELECT tid, unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}]+')) AS run,
                generate_subscripts(regexp_extract_all(text, '[\p{{L}}\p{{N}}]+'), 1) AS ri FROM tx),
pieces AS (SELECT tid, ri, unnest(regexp_extract_all(run, '\p{{Han}}+|[^\p{{Han}}]+')) AS piece,
                  generate_subscripts(regexp_extract_all(run, '\p{{Han}}+|[^\p{{Han}}]+'), 1) AS pi
           FROM runs),
hp AS (SELECT DISTINCT piece FROM pieces WHERE regexp_matches(piece, '^\p{{Han}}')),
cut AS (WITH RECURSIVE s(piece, pos, len) AS (
          SELECT h.piece, 1, {c0} FROM hp h {j0}
          UNION ALL
          SELECT s.piece, s.pos + s.len, {c1} FROM s {j1}
          WHERE s.pos + s.len <= length(s.piece))
        SELECT piece, pos, substr(piece, pos, len) AS word FROM s),
raw AS (SELECT p.tid, p.ri, p.pi, c.pos, c.word FROM pieces p JOIN cut c ON c.piece = p.piece
        UNION ALL
        SELECT tid, ri, pi, 0, piece FROM pieces WHERE NOT regexp_matches(piece, '^\p{{Han}}')),
tok AS (SELECT {kp}r.tid, r.ri, r.pi, r.pos, r.word FROM raw r JOIN tx t ON t.tid = r.tid
        WHERE length(r.word) >= 2 AND r.word NOT IN (SELECT w FROM dropped WHERE w IS NOT NULL))"""


def _texts_short() -> str:
    return (f"(SELECT {decoded_media_id()} AS media_id, content AS text, ctime FROM short_reviews "
            f"WHERE {decoded_media_id()} IS NOT NULL AND content IS NOT NULL)")


def _texts_long() -> str:
    return (f"(SELECT {parsed_id('media_id')} AS media_id, comment_detail AS text FROM review_bodies "
            f"WHERE {parsed_id('media_id')} IS NOT NULL AND comment_detail IS NOT NULL)")


def _counts(texts: str, keys: str) -> str:
    return f"""(SELECT {keys}, word, CAST(count(*) AS BIGINT) AS word_num FROM tok GROUP BY {keys}, word)"""


def _top(counts: str, keys: str, cols: str) -> str:
    return f"""SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY word_num DESC, word) AS rn
  FROM {counts}) WHERE rn <= 10"""


_LOADED_SHORT = f"(SELECT * FROM {_texts_short()} WHERE ctime IS NOT NULL)"

WORD_CLOUD_SHORT_SQL = (f"WITH {_token_ctes(_LOADED_SHORT, 'media_id')} " +
                        _top(_counts(None, "media_id"), "media_id", "media_id, word, word_num"))
WORD_CLOUD_LONG_SQL = (f"WITH {_token_ctes(_texts_long(), 'media_id')} " +
                       _top(_counts(None, "media_id"), "media_id", "media_id, word, word_num"))
MEDIA_WORD_COUNTS_SQL = (f"WITH {_token_ctes(_texts_short(), 'media_id')} "
                         f"SELECT * FROM {_counts(None, 'media_id')}")
WORD_CLOUD_BY_DAY_SQL = (
    "WITH " + _token_ctes(
        f"(SELECT media_id, text, {local_date()} AS day FROM {_texts_short()} WHERE ctime IS NOT NULL)",
        "media_id, day")
    + " " + _top(_counts(None, "media_id, day"), "media_id, day", "media_id, day, word, word_num"))

_LOADED = f"""(SELECT 'short' AS kind, {local_date()} AS day, {decoded_media_id()} AS media_id, content AS text
  FROM short_reviews WHERE ctime IS NOT NULL
  UNION ALL
  SELECT 'long', s.day, {parsed_id('b.media_id')}, b.comment_detail FROM review_bodies b
  JOIN (SELECT {parsed_id('_id')} AS k, min({local_date()}) AS day FROM review_summaries
        WHERE ctime IS NOT NULL GROUP BY 1) s ON s.k = {parsed_id('b._id')})"""
_CLOUD = "QUALIFY row_number() OVER (PARTITION BY kind, media_id ORDER BY sum(n) DESC, word) <= 10"

WORD_CLOUD_REFRESH_SQL = f"""WITH {_token_ctes(
    f"(SELECT * FROM {_LOADED} WHERE media_id IS NOT NULL AND text IS NOT NULL)", "kind, day, media_id")},
c AS (SELECT kind, day, media_id, word, count(*) AS n FROM tok GROUP BY ALL),
d AS (SELECT max(day) - 1 AS day FROM {_LOADED}),
old AS (SELECT kind, media_id, word FROM c WHERE day < (SELECT day FROM d) GROUP BY kind, media_id, word {_CLOUD}),
new AS (SELECT kind, media_id, word FROM c WHERE day <= (SELECT day FROM d) GROUP BY kind, media_id, word {_CLOUD})
SELECT *, 'added' AS change FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)
"""

WORD_CLOUD_TRENDING_SQL = f"""WITH {_token_ctes(
    f"(SELECT media_id, text, {local_date()} AS day FROM {_texts_short()} WHERE ctime IS NOT NULL)", "media_id, day")},
c AS (SELECT media_id, day, word, count(*) AS n FROM tok GROUP BY ALL),
d AS (SELECT media_id, day, sum(n) AS n FROM c GROUP BY ALL),
w AS (SELECT d.media_id, d.day, d.n, sum(p.n) AS week FROM d JOIN d p
      ON p.media_id = d.media_id AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL),
s AS (SELECT c.media_id, c.day, c.word, c.n / w.n AS share, coalesce((SELECT sum(p.n) FROM c p
      WHERE p.media_id = c.media_id AND p.word = c.word AND p.day BETWEEN c.day - 7 AND c.day - 1), 0) / w.week AS week_share
      FROM c JOIN w USING (media_id, day))
SELECT media_id, day, CAST(row_number() OVER (PARTITION BY media_id, day ORDER BY rise DESC, word) AS INTEGER) AS rank,
       word, share, week_share, rise
FROM (SELECT *, round(share - week_share, 9) AS rise FROM s) WHERE rise > 0 QUALIFY rank <= 10
"""

REVIEW_TOKENS_SQL = f"""WITH {_token_ctes("(SELECT _id, content AS text FROM short_reviews WHERE content IS NOT NULL)", "_id")}
SELECT _id, CAST(row_number() OVER (PARTITION BY tid ORDER BY ri, pi, pos) AS INTEGER) AS seq, word
FROM tok
"""

SIMILAR_MEDIA_BY_REVIEW_WORDS_SQL = f"""WITH {_token_ctes(_texts_short(), 'media_id')},
c AS {_counts(None, 'media_id')},
n AS (SELECT count(DISTINCT media_id) AS n FROM c),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
w AS (SELECT c.media_id, c.word, c.word_num * ln((n.n + 1.0) / (df.df + 1.0)) AS w
      FROM c JOIN df USING (word), n),
nw AS (SELECT media_id, word, w / sqrt(sum(w * w) OVER (PARTITION BY media_id)) AS u FROM w WHERE w <> 0),
p AS (SELECT a.media_id AS media_id, b.media_id AS compare_media_id, sum(a.u * b.u) AS cos_sim
      FROM nw a JOIN nw b ON a.word = b.word AND a.media_id <> b.media_id
      GROUP BY 1, 2 HAVING sum(a.u * b.u) > 0)
SELECT media_id, CAST(rank AS INTEGER) AS rank, compare_media_id, cos_sim FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY round(cos_sim, 9) DESC, compare_media_id) AS rank
  FROM p) WHERE rank <= 10
"""

_DAILY = f"""(SELECT {decoded_media_id()} AS media_id, {local_date()} AS day, CAST(count(*) AS BIGINT) AS reviews
  FROM short_reviews WHERE ctime IS NOT NULL AND {decoded_media_id()} IS NOT NULL GROUP BY 1, 2)"""

DAILY_SHORT_REVIEW_VOLUME_SQL = f"SELECT * FROM {_DAILY}"

TOP_REVIEWED_MEDIA_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, media_id, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY reviews DESC, media_id) AS rank FROM {_DAILY})
WHERE rank <= 10
"""

DUPLICATE_REVIEW_TEXTS_SQL = f"""
SELECT content, CAST(count(*) AS BIGINT) AS n_reviews, min(review_id) AS first_review_id
FROM short_reviews WHERE NOT {blank('content')} GROUP BY content HAVING count(*) >= 2
"""
