-- Ledger rows whose registry id is absent from the registry export.
SELECT id, registry_id, pub_id, doi, ark, 'not found' AS reason
FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM registry_record r WHERE r.registry_id = l.registry_id)
