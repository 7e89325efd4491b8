-- Ledger rows of the fiscal year starting 2026-10-01 with neither DOI.
SELECT id, registry_id, pub_id, substring(ark, 12) AS repo_id
FROM ledger
WHERE doi IS NULL AND registry_doi IS NULL AND date_stamp >= DATE '2026-10-01'
