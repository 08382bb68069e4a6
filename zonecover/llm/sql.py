"""Reference implementations of the corpus plans in plain DuckDB SQL over the same tables.

The queries are not built to scale and share no code with the operators, so tests use them as an
independent check.
"""

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
sites(site, prefix, site_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
fitted AS (
    SELECT page_id, host, path,
           arg_max(site || prefix, length(site || prefix)) AS rule,
           arg_max(site_verdict, length(site || prefix)) AS site_verdict
    FROM parts LEFT JOIN sites
        ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY ALL
),
categorised AS (
    SELECT *, CASE
        WHEN rule IS NOT NULL THEN NULL
        WHEN path <> '' AND regexp_matches(host, 'casino|poker|betting') THEN 'gambling'
        WHEN path <> '' AND regexp_matches(host, '-pills|viagra') THEN 'pharmacy'
        WHEN path <> '' AND regexp_matches(host, 'porn|\.xxx$') THEN 'adult'
        WHEN regexp_matches(host, '(^|\.)ads[.-]') THEN 'advertising'
        WHEN regexp_matches(path, '/login(/|$)|/wp-admin/') THEN 'account pages'
        WHEN regexp_matches(path, '\.(exe|apk|dmg)$') THEN 'programs' END AS category
    FROM fitted
)
SELECT page_id, host, path, rule,
       coalesce(site_verdict, if(category IS NULL, 'allow', 'block')) AS verdict, category
FROM categorised
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda at_word: array_to_string(words[at_word:at_word + 3], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_common
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_common >= 80 * (x.n + y.n - n_common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

# The exactly computable part of the standard mix. Sources hit their cap in order of size / weight,
# so each position in that order yields a candidate level, and the maximum is the correct one.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER w - source_size))
           / (sum(weight) OVER () - sum(weight) OVER w + weight) AS level
    FROM sources WINDOW w AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# Ground truth for evaluating the approximate nearest-neighbour search.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
        AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank
FROM scored QUALIFY rank <= 5
"""
