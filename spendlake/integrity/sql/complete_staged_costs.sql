SELECT *
FROM staged_costs
WHERE usage_start_date IS NOT NULL AND usage_end_date IS NOT NULL
    AND unrounded_cost IS NOT NULL AND cost IS NOT NULL AND invoice_date IS NOT NULL
