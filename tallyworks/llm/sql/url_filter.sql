-- Each page's verdict: that of the longest rule that fits its address as written, or else in
-- canonical form.
WITH rules (rule_host, rule_path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
addresses AS MATERIALIZED (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
forms AS (
    SELECT page, true AS as_written, host, path FROM addresses
    UNION ALL
    SELECT page, false, regexp_replace(split_part(host, '@', -1), '\.?(:\d*)?$', ''),
           if(path = '', '/', path)
    FROM addresses
),
best AS (
    SELECT page, as_written, rule_host || rule_path AS rule, action
    FROM forms JOIN rules
      ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (
        PARTITION BY page ORDER BY as_written DESC, length(rule_host || rule_path) DESC
    ) = 1
)
SELECT page_id, host, path, if(as_written, best.rule, NULL) AS rule,
       coalesce(action, 'allow') AS verdict, best.rule AS deciding_rule
FROM addresses LEFT JOIN best USING (page)
