"""Common table expressions shared by the jobs' SQL queries, in the DuckDB dialect."""

GRAPH_CTES = """
WITH RECURSIVE
profiles AS (
    FROM people
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, age NULLS LAST) = 1),
vertices AS (
    SELECT id, name, age
    FROM (SELECT id FROM people UNION SELECT unnest([src, dst]) FROM follow_edges)
    LEFT JOIN profiles USING (id)),
degrees AS (
    SELECT id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
    FROM vertices
    LEFT JOIN (SELECT dst AS id, count(*) AS n FROM follow_edges GROUP BY dst) i USING (id)
    LEFT JOIN (SELECT src AS id, count(*) AS n FROM follow_edges GROUP BY src) o USING (id)),
directed_degrees AS (
    SELECT id, unnest(['in', 'out', 'total']) AS direction,
           unnest([in_degree, out_degree, in_degree + out_degree]) AS degree
    FROM degrees),
triplets AS (
    SELECT src, s.name AS src_name, s.age AS src_age, weight,
           dst, d.name AS dst_name, d.age AS dst_age
    FROM follow_edges JOIN vertices s ON s.id = src JOIN vertices d ON d.id = dst),
links AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
adjacent AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
costed AS (SELECT src, dst, coalesce(weight, 1)::DOUBLE AS cost FROM follow_edges),
changes AS (SELECT DISTINCT * FROM follow_events WHERE kind IN ('follow', 'unfollow')),
new_follows AS (FROM changes WHERE kind = 'follow'),
deciding AS (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1),
changed_edges AS (
    SELECT src, dst, weight, event_time AS changed_at FROM deciding WHERE kind = 'follow'
    UNION ALL
    SELECT src, dst, weight, NULL FROM follow_edges ANTI JOIN deciding USING (src, dst))
"""
