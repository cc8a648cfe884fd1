"""DuckDB SQL equivalents of the queries in `queries.pages` that need no HTML parsing."""

SLATE_FILE_CATALOG = r"""
WITH files AS (
    SELECT path, string_split(path, '/') AS part, count(DISTINCT saved_at) AS n_saves,
        max(saved_at) FILTER (html IS NOT NULL) AS saved_at,
        arg_max(strlen(html), saved_at) FILTER (html IS NOT NULL) AS n_bytes
    FROM slate_pages GROUP BY path
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(
            path, 'data/[^/]+/\d\d-\d\d-\d\d/[^/]+/(batting|pitching)\.html')
        THEN CAST(try_strptime(part[3][:6] || '20' || part[3][7:], '%m-%d-%Y') AS DATE)
        END AS slate_date
    FROM files
)
SELECT path, if(slate_date IS NULL, NULL, part[2]) AS site, slate_date,
    if(slate_date IS NULL, NULL, part[4]) AS tag,
    if(slate_date IS NULL, NULL, part[5][:-6]) AS kind, n_saves, saved_at, n_bytes
FROM dated
"""

MISSING_SLATE_PAGES = r"""
WITH folders AS (
    SELECT folder FROM lineup_requests
    UNION
    SELECT regexp_replace(path, '/(batting|pitching)\.html$', '') FROM slate_pages
    WHERE regexp_matches(path, '/(batting|pitching)\.html$')
), wanted AS (SELECT folder, unnest(['batting', 'pitching']) AS kind FROM folders)
SELECT folder, kind,
    (SELECT count(*) FROM lineup_requests r WHERE r.folder = wanted.folder) AS n_requests
FROM wanted
WHERE folder || '/' || kind || '.html' NOT IN (SELECT path FROM slate_pages WHERE html IS NOT NULL)
"""
