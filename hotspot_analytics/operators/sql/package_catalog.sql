SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, id, name, amount, duration_hours,
       coalesce(upload_rate, 0) AS upload_rate, coalesce(download_rate, 0) AS download_rate, created_at
FROM packages
