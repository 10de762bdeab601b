"""DuckDB versions of the corpus queries expressible in SQL, using views named after the tables."""

URL_VERDICTS = r"""
WITH rules(suffix, start, verdict) AS (
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || start) DESC) = 1
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id,
           item.vec_id,
           CAST(list_dot_product(query.vector, item.vector) AS BIGINT) AS score
    FROM vectors AS query
    JOIN vectors AS item ON item.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
"""
