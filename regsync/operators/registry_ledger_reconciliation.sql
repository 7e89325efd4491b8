-- Registry ids present on one side only, or on both with a disagreeing DOI.
WITH ids AS (
  SELECT registry_id FROM ledger UNION SELECT registry_id FROM registry_record
)
SELECT i.registry_id,
  EXISTS (SELECT 1 FROM ledger l WHERE l.registry_id = i.registry_id) AS in_ledger,
  EXISTS (SELECT 1 FROM registry_record r WHERE r.registry_id = i.registry_id) AS in_registry,
  EXISTS (SELECT 1 FROM ledger l JOIN registry_record r ON r.registry_id = l.registry_id
          WHERE l.registry_id = i.registry_id AND l.registry_doi IS NOT NULL
            AND r.doi IS NOT NULL AND r.doi <> 'None' AND lower(l.registry_doi) <> lower(r.doi)) AS doi_mismatch
FROM ids i
