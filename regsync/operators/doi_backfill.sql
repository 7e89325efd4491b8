-- Ledger ids filled with the registry's DOI.
SELECT DISTINCT l.id, l.registry_id, l.pub_id, r.doi AS registry_doi
FROM ledger l
JOIN registry_record r ON r.registry_id = l.registry_id
WHERE l.doi IS NULL AND l.registry_doi IS NULL AND l.date_stamp >= DATE '2026-10-01'
  AND r.doi IS NOT NULL AND r.doi <> 'None'
