SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM cost_facts
