SELECT service_name,
       (sum(cost) FILTER (month(invoice_date) = 1))::DECIMAL(25, 2) AS m01,
       (sum(cost) FILTER (month(invoice_date) = 2))::DECIMAL(25, 2) AS m02,
       (sum(cost) FILTER (month(invoice_date) = 3))::DECIMAL(25, 2) AS m03,
       (sum(cost) FILTER (month(invoice_date) = 4))::DECIMAL(25, 2) AS m04,
       (sum(cost) FILTER (month(invoice_date) = 5))::DECIMAL(25, 2) AS m05,
       (sum(cost) FILTER (month(invoice_date) = 6))::DECIMAL(25, 2) AS m06,
       (sum(cost) FILTER (month(invoice_date) = 7))::DECIMAL(25, 2) AS m07,
       (sum(cost) FILTER (month(invoice_date) = 8))::DECIMAL(25, 2) AS m08,
       (sum(cost) FILTER (month(invoice_date) = 9))::DECIMAL(25, 2) AS m09,
       (sum(cost) FILTER (month(invoice_date) = 10))::DECIMAL(25, 2) AS m10,
       (sum(cost) FILTER (month(invoice_date) = 11))::DECIMAL(25, 2) AS m11,
       (sum(cost) FILTER (month(invoice_date) = 12))::DECIMAL(25, 2) AS m12,
       sum(cost)::DECIMAL(25, 2) AS year_cost
FROM cost_facts JOIN services USING (service_id)
WHERE year(invoice_date) = 2023
GROUP BY ALL
