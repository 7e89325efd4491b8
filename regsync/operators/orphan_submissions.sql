-- Ledger rows whose work is gone or has no repository record.
SELECT id, registry_id, pub_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM publication p WHERE p.pub_id = l.pub_id) THEN 'work missing'
       ELSE 'no repository record' END AS reason
FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM publication p WHERE p.pub_id = l.pub_id)
   OR NOT EXISTS (SELECT 1 FROM pub_record r WHERE r.pub_id = l.pub_id AND lower(rtrim(r.source)) = 'campusrepo')
