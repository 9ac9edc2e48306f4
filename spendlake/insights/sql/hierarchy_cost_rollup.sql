WITH placed AS (
    SELECT project_id, [p FOR p IN string_split(project_hierarchy, '/') IF p <> ''] AS pieces,
           coalesce(sum(cost), 0) AS cost
    FROM projects LEFT JOIN cost_facts USING (project_id)
    GROUP BY project_id, project_hierarchy
)
SELECT array_to_string(pieces[:depth], '/') AS node_path,
       CASE WHEN depth > 1 THEN array_to_string(pieces[:depth - 1], '/') END AS parent_path,
       depth::INT AS depth, count(*) AS project_count,
       sum(if(depth = len(pieces), cost, 0))::DECIMAL(25, 2) AS direct_cost,
       sum(cost)::DECIMAL(25, 2) AS total_cost
FROM (SELECT *, unnest(generate_series(1, len(pieces))) AS depth FROM placed)
GROUP BY 1, 2, 3
