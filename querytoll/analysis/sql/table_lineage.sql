WITH RECURSIVE loads AS (
    SELECT statement_string, duration_microsec,
           [regexp_extract(mention, '[A-Z0-9_.]+\z')
            FOR mention IN regexp_extract_all($bare_code, '\b(?:FROM|JOIN|INTO|UPDATE)[[:space:]]+[A-Z0-9_.]+')
            IF mention[1] IN ('I', 'U')][1] AS target
    FROM statement_log
    WHERE operation IN ('INSERT', 'UPDATE')
),
targets AS (
    SELECT target, count(*) AS executions, sum(duration_microsec) AS load_us
    FROM loads
    WHERE target IS NOT NULL
    GROUP BY target
),
feeds AS (
    SELECT DISTINCT table_name AS source, target
    FROM loads JOIN ($named_tables) USING (statement_string)
    WHERE table_name <> target
),
searches(target, links, frontier, seen) AS (
    SELECT target, 0::BIGINT, [target], [target] FROM targets
    UNION ALL
    SELECT s.target, s.links + 1, list(DISTINCT f.source), s.seen || list(DISTINCT f.source)
    FROM (SELECT *, unnest(frontier) AS reached FROM searches) s JOIN feeds f ON f.target = s.reached
    WHERE NOT list_contains(s.seen, f.source)
    GROUP BY s.target, s.links, s.seen
),
paths AS (SELECT target, links, unnest(frontier) AS source FROM searches WHERE links > 0)
SELECT t.target AS table_name, t.executions, t.load_us / 1000 AS load_ms,
       count(*) FILTER (links = 1) AS direct_sources, count(source) AS upstream_tables,
       count(source) FILTER (source NOT IN (SELECT target FROM feeds)) AS origin_tables,
       coalesce(max(links), 0) AS depth, (t.load_us + coalesce(sum(u.load_us), 0)) / 1000 AS total_load_ms
FROM targets t LEFT JOIN paths p ON p.target = t.target LEFT JOIN targets u ON u.target = p.source
GROUP BY t.target, t.executions, t.load_us
