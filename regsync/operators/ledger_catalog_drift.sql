-- Ledger rows whose DOI or repository id disagrees with the work's latest repository record.
WITH latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY pub_id ORDER BY record_id DESC) AS rn
    FROM pub_record r
    WHERE lower(rtrim(source)) = 'campusrepo' AND created_when >= TIMESTAMP '2025-10-01 00:00:00'
  ) x WHERE rn = 1
), flags AS (
  SELECT l.id, l.registry_id, l.pub_id, r.record_id,
    coalesce(lower(rtrim(l.doi)) <> lower(rtrim(r.doi)), false) AS doi_differs,
    coalesce(lower(substring(l.ark, 12)) <> lower(r.repo_id), false) AS repo_id_differs,
    (l.doi IS NULL AND r.doi IS NOT NULL) AS doi_missing
  FROM ledger l JOIN latest r ON r.pub_id = l.pub_id
)
SELECT * FROM flags WHERE doi_differs OR repo_id_differs OR doi_missing
