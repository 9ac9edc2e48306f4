WITH RECURSIVE used AS (
    SELECT DISTINCT project_id, service_id, count(DISTINCT project_id) OVER () AS n
    FROM cost_facts
    WHERE cost > 0 AND project_id IS NOT NULL AND service_id IS NOT NULL
), contained(project_id, n, service_ids) AS (
    SELECT project_id, n, [service_id] FROM used
    UNION ALL
    SELECT project_id, n, list_append(service_ids, service_id)
    FROM contained JOIN used USING (project_id, n)
    WHERE service_id > service_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY service_ids, service_id) * 50 >= greatest(3 * 50, n)
)
SELECT service_ids, len(service_ids)::INT AS bundle_size, count(*) AS project_count,
       count(*) / n AS support
FROM contained
WHERE len(service_ids) >= 2
GROUP BY service_ids, n
