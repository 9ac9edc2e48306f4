SELECT project_id, row_number() OVER ranking AS position, total_cost,
       (sum(total_cost) OVER ranking)::DECIMAL(25, 2) AS cumulative_cost,
       cumulative_cost / sum(total_cost) OVER () AS cumulative_share,
       (cumulative_cost - total_cost) * 5 < sum(total_cost) OVER () * 4 AS in_top_80
FROM (SELECT project_id, sum(cost)::DECIMAL(25, 2) AS total_cost FROM cost_facts GROUP BY ALL)
WHERE project_id IS NOT NULL AND total_cost > 0
WINDOW ranking AS (ORDER BY total_cost DESC, project_id)
