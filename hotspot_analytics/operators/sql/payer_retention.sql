WITH paid AS (
  SELECT phone, CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week, amount
  FROM payments WHERE upper(status) = 'PAID'
),
firsts AS (SELECT phone, min(week) AS cohort_week FROM paid GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS customers FROM firsts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(DISTINCT phone) AS payers,
       count(DISTINCT phone) / any_value(customers) AS share, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue
FROM paid JOIN firsts USING (phone) JOIN sizes USING (cohort_week)
GROUP BY 1, 2
