FROM ${facts_with_month} WHERE credit_type IS NULL AND sku_id IS NOT NULL AND usage_amount > 0
