"""Reference SQL (DuckDB dialect) for the tag TF-IDF jobs, used by the tests.
The hashed variants have none: DuckDB has no Murmur3, so their tests
compare them with the vocabulary variants when no two tags share a bucket."""

_TF = """tf AS (SELECT id, term, CAST(count(*) AS BIGINT) AS tf FROM (
    SELECT id, unnest(string_split(metadata, ',')) AS term FROM item_tags WHERE metadata IS NOT NULL)
  GROUP BY id, term),
n AS (SELECT count(*) AS n FROM item_tags),
df AS (SELECT term, CAST(count(*) AS BIGINT) AS doc_freq FROM tf GROUP BY term),
w AS (SELECT tf.id, tf.term, tf.tf, tf.tf * ln((n.n + 1.0) / (df.doc_freq + 1.0)) AS weight
      FROM tf JOIN df USING (term), n)"""

_PAIRS = _TF + """,
u AS (SELECT id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS u
      FROM w WHERE weight <> 0),
p AS (SELECT a.id AS season_id, b.id AS compare_season_id, sum(a.u * b.u) AS cos_sim
      FROM u a JOIN u b ON a.term = b.term AND a.id <> b.id GROUP BY 1, 2 HAVING sum(a.u * b.u) > 0)"""

ITEM_TAG_ROWS_SQL = """
SELECT id, CAST(generate_subscripts(string_split(metadata, ','), 1) - 1 AS INTEGER) AS position,
       unnest(string_split(metadata, ',')) AS tag
FROM item_tags WHERE metadata IS NOT NULL
"""

VOCABULARY_TERM_FREQUENCIES_SQL = f"WITH {_TF} SELECT id, term, tf FROM tf"

TAG_DOCUMENT_FREQUENCIES_SQL = f"""WITH {_TF}
SELECT term, doc_freq, ln((n.n + 1.0) / (doc_freq + 1.0)) AS idf FROM df, n"""

TAG_TFIDF_WEIGHTS_SQL = f"WITH {_TF} SELECT id, term, tf, weight FROM w"

SIMILAR_BY_VOCABULARY_TFIDF_SQL = f"WITH {_PAIRS} SELECT * FROM p"

TOP_SIMILAR_ITEMS_SQL = f"""WITH {_PAIRS}
SELECT season_id, CAST(rank AS INTEGER) AS rank, compare_season_id, cos_sim FROM (
  SELECT *, row_number() OVER (PARTITION BY season_id
                               ORDER BY round(cos_sim, 9) DESC, compare_season_id) AS rank FROM p)
WHERE rank <= 10"""

SERIES_CLUSTERS_SQL = f"""WITH RECURSIVE {_PAIRS},
e AS (SELECT season_id AS a, compare_season_id AS b FROM p WHERE round(cos_sim, 9) >= 0.8),
reach(v, c) AS (SELECT a, a FROM e UNION SELECT e.b, r.c FROM reach r JOIN e ON e.a = r.v)
SELECT v AS season_id, min(c) AS cluster_id FROM reach GROUP BY v"""
