SELECT checkout_id, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
FROM payments WHERE checkout_id IS NOT NULL
GROUP BY checkout_id HAVING count(*) >= 2
