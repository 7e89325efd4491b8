-- Flagged records per problem, and a total row with problem NULL.
WITH recs AS (
  SELECT DISTINCT registry_id, workflow_status, hidden_flag
  FROM registry_record
  WHERE site_ownership_code = 'KXNLSCH' AND date_first_submitted >= DATE '2024-10-01'
), counts AS (
  SELECT 'SV Status' AS problem, count_if(workflow_status = 'SV') AS records FROM recs
  UNION ALL
  SELECT 'Hidden', count_if(hidden_flag) FROM recs
)
SELECT problem, records FROM counts
UNION ALL
SELECT NULL, sum(records)::BIGINT FROM counts
