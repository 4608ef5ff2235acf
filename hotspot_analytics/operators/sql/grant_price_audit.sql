SELECT p.id AS payment_id, p.amount,
       (SELECT count(*) FROM packages k WHERE k.amount = p.amount) AS matching_packages
FROM payments p
WHERE p.status = 'PAID' AND p.duration_minutes > 0 AND p.rhid IS NOT NULL
  AND (SELECT count(*) FROM packages k WHERE k.amount = p.amount) <> 1
