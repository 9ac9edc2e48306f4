-- A charge's unique key as one value; null if any of its parts is.
CASE WHEN credit_type IS NOT NULL AND cost_type IS NOT NULL
    AND usage_start_date IS NOT NULL AND usage_end_date IS NOT NULL
    AND project_id IS NOT NULL AND service_id IS NOT NULL AND sku_id IS NOT NULL
THEN [
    credit_type, cost_type, usage_start_date::TEXT, usage_end_date::TEXT,
    project_id, service_id, sku_id
] END
