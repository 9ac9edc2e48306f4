-- From previous_cost to cost in whole percent, halves away from zero, computed in whole cents.
SELECT coalesce(sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(d))), 0)::BIGINT
FROM (
    SELECT ((cost - previous_cost)::DECIMAL(30, 2) * 100)::HUGEINT AS n,
           (coalesce(nullif(previous_cost, 0), 1)::DECIMAL(30, 2) * 100)::HUGEINT AS d
)
