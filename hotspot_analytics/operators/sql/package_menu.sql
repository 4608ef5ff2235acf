SELECT row_number() OVER (ORDER BY amount ASC NULLS FIRST, id ASC) AS position, id, name, amount,
       CASE WHEN coalesce(download_rate, 0) = 0 THEN 'Max'
            ELSE CAST(CAST(floor((download_rate * 2 + 1000) / 2000) AS BIGINT) AS VARCHAR) END AS speed,
       row_number() OVER (ORDER BY amount ASC NULLS FIRST, id ASC) = 1 AS is_default
FROM packages
