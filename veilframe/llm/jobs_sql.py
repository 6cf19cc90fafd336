"""Brute-force DuckDB queries for the corpus jobs expressible in SQL, used as an independent reference in tests."""

URL_VERDICTS = r"""
WITH site_rules (site, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT page_id, host, path,
        arg_max(site || prefix, length(site || prefix)) AS rule,
        arg_max(verdict, length(site || prefix)) AS site_verdict,
        CASE
            WHEN starts_with(path, '/wp-login.php') THEN '*/wp-login.php'
            WHEN starts_with(path, '/wp-admin/') THEN '*/wp-admin/'
            WHEN contains(host, '-pills.') THEN '*-pills.*'
            WHEN contains('.' || host, '.casino-') THEN 'casino-*'
            WHEN ends_with(path, '.exe') THEN '*/*.exe$'
            WHEN contains(host, '-bets.') THEN '*-bets.*'
            WHEN contains('.' || host, '.adult-') THEN 'adult-*'
            WHEN contains('.' || host, '.spam-') THEN 'spam-*'
            WHEN contains('.' || host, '.ads-') THEN 'ads-*'
        END AS unwanted
    FROM located LEFT JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
)
SELECT page_id, host, path, rule, coalesce(site_verdict, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
    coalesce(rule, unwanted) AS pattern
FROM judged
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS partner FROM usable AS one, usable AS other
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""
