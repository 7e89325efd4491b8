-- Site records since 2024-10-01 that are unreleased ('SV') or hidden, each labelled.
WITH recs AS (
  SELECT DISTINCT registry_id, workflow_status, hidden_flag
  FROM registry_record
  WHERE site_ownership_code = 'KXNLSCH' AND date_first_submitted >= DATE '2024-10-01'
)
SELECT 'SV Status' AS problem, registry_id, workflow_status, hidden_flag FROM recs WHERE workflow_status = 'SV'
UNION ALL
SELECT 'Hidden' AS problem, registry_id, workflow_status, hidden_flag FROM recs WHERE hidden_flag
