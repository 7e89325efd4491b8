-- Matched submissions whose record time, cut to milliseconds, is later than the ledger's.
WITH latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY pub_id ORDER BY record_id DESC) AS rn
    FROM pub_record r
    WHERE lower(rtrim(source)) = 'campusrepo' AND created_when >= TIMESTAMP '2025-10-01 00:00:00'
  ) x WHERE rn = 1
), pairs AS (
  SELECT DISTINCT r.record_id, l.registry_id
  FROM latest r
  JOIN ledger l
    ON l.registry_id >= 2568336
   AND (lower(rtrim(r.doi)) = lower(rtrim(l.doi))
        OR lower(rtrim(r.repo_id)) = lower(rtrim(substring(l.ark, 12)))
        OR r.pub_id = l.pub_id)
)
SELECT DISTINCT p.registry_id, p.record_id,
  date_trunc('millisecond', r.modified_when) AS record_modified_when,
  date_trunc('millisecond', l.modified_when) AS ledger_modified_when
FROM pairs p
JOIN latest r ON r.record_id = p.record_id
JOIN ledger l ON l.registry_id = p.registry_id
WHERE date_trunc('millisecond', r.modified_when) > date_trunc('millisecond', l.modified_when)
