"""Reference SQL fragments shared by the jobs' reference statements.

The statements are DuckDB SQL over the project's tables registered as views
under their own names.  They restate what a job returns in plain set
operations -- every user-movie score, a windowed top 10, a regular grammar
for request payloads -- so the test suite can compare each Spark job with an
independent computation.
"""

USABLE = "userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"

RELEVANT = "userId IS NOT NULL AND movieId IS NOT NULL AND (rating >= 4.0 OR isnan(rating))"

# Every saved user's ten best movies by dot product (ties: smaller movie id).
TOP10_CTE = """
top10 AS (
  SELECT userId, rank, movieId, rating FROM (
    SELECT u.id AS userId, i.id AS movieId, list_dot_product(u.features, i.features) AS rating,
           row_number() OVER (PARTITION BY u.id
                              ORDER BY list_dot_product(u.features, i.features) DESC, i.id)::INT AS rank
    FROM saved_user_factors u, saved_item_factors i)
  WHERE rank <= 10)
"""

# Distinct relevant pairs with their row counts, and relevant rows per user.
RELEVANT_CTE = f"""
rel AS (SELECT userId, movieId, count(*) AS n FROM movie_ratings WHERE {RELEVANT} GROUP BY userId, movieId),
nrel AS (SELECT userId, sum(n)::BIGINT AS n_relevant FROM rel GROUP BY userId)
"""

# Per evaluated user: relevant rows, hits, Precision@10 and NDCG@10.
USER_METRICS_CTE = """
hits AS (SELECT t.userId, count(*) AS n_hits, sum(1.0 / log2(t.rank + 1)) AS dcg
         FROM top10 t JOIN rel r ON t.userId = r.userId AND t.movieId = r.movieId GROUP BY t.userId),
metrics AS (
  SELECT n.userId, n.n_relevant, coalesce(h.n_hits, 0)::INT AS n_hits,
         coalesce(h.n_hits, 0) / 10.0 AS precision_at_10,
         coalesce(h.dcg, 0) / list_sum(list_transform(range(1, least(n.n_relevant, 10) + 1),
                                                      lambda r: 1.0 / log2(r + 1))) AS ndcg_at_10
  FROM nrel n JOIN (SELECT DISTINCT userId FROM top10) l ON l.userId = n.userId
  LEFT JOIN hits h ON h.userId = n.userId)
"""

# Usable rows scored by the saved model (prediction in double).
SCORED_CTE = f"""
scored AS (
  SELECT r.userId, r.movieId, r.rating,
         list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS prediction
  FROM (SELECT * FROM movie_ratings WHERE {USABLE}) r
  JOIN saved_user_factors u ON u.id = r.userId
  JOIN saved_item_factors i ON i.id = r.movieId)
"""

# A request payload: one flat JSON object (single quotes allowed) whose field
# "userId" holds an integer literal; other fields hold scalars.
_KEY = r"""(?:"[^"\\]*"|'[^'\\]*')"""
_VALUE = r"""(?:"[^"\\]*"|'[^'\\]*'|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"""
_PAIR = rf"""\s*{_KEY}\s*:\s*{_VALUE}\s*"""
_USER = r"""\s*(?:"userId"|'userId')\s*:\s*(-?(?:0|[1-9][0-9]*))\s*"""
REQUEST_PATTERN = rf"""^\s*\{{(?:{_PAIR},)*{_USER}(?:,{_PAIR})*\}}\s*$"""

_PATTERN_LITERAL = REQUEST_PATTERN.replace("'", "''")

DECODED_CTE = f"""
payloads AS (SELECT partition, "offset", timestamp, try(decode(value)) AS payload FROM user_requests),
raw_ids AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN regexp_matches(payload, '{_PATTERN_LITERAL}')
              THEN TRY_CAST(regexp_extract(payload, '{_PATTERN_LITERAL}', 1) AS BIGINT) END AS raw_id
  FROM payloads),
decoded AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN raw_id BETWEEN -2147483648 AND 2147483647 THEN raw_id::INT END AS userId
  FROM raw_ids)
"""
