WITH pools AS (
    SELECT month, (sum(if(project_id IS NULL, cost, 0)) * 100)::HUGEINT AS pool
    FROM ${facts_with_month}
    GROUP BY ALL
), shares AS (
    SELECT project_id, month, pool, (cost * 100)::HUGEINT AS own,
           sum(own) OVER (PARTITION BY month) AS base,
           abs(pool) * own // base AS share, abs(pool) * own % base AS remainder
    FROM ${project_months} JOIN pools USING (month)
    WHERE cost > 0
), allocated AS (
    SELECT project_id, month,
           row_number() OVER (PARTITION BY month ORDER BY remainder DESC, project_id) AS place,
           abs(pool) - sum(share) OVER (PARTITION BY month) AS leftover,
           sign(pool) * (share + (place <= leftover)::INT) AS cents
    FROM shares
)
SELECT project_id, month, cost AS own_cost,
       (coalesce(cents, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(25, 2) AS allocated_cost,
       (own_cost + allocated_cost)::DECIMAL(25, 2) AS total_cost
FROM ${project_months} LEFT JOIN allocated USING (project_id, month)
