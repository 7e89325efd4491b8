-- Latest repository records paired with updatable submissions on doi, repo id or pub id (OR join).
WITH latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY pub_id ORDER BY record_id DESC) AS rn
    FROM pub_record r
    WHERE lower(rtrim(source)) = 'campusrepo' AND created_when >= TIMESTAMP '2025-10-01 00:00:00'
  ) x WHERE rn = 1
)
SELECT r.pub_id, r.record_id, l.registry_id,
  coalesce(bool_or(lower(rtrim(r.doi)) = lower(rtrim(l.doi))), false) AS by_doi,
  coalesce(bool_or(lower(rtrim(r.repo_id)) = lower(rtrim(substring(l.ark, 12)))), false) AS by_repo_id,
  coalesce(bool_or(r.pub_id = l.pub_id), false) AS by_pub_id
FROM latest r
JOIN ledger l
  ON l.registry_id >= 2568336
 AND (lower(rtrim(r.doi)) = lower(rtrim(l.doi))
      OR lower(rtrim(r.repo_id)) = lower(rtrim(substring(l.ark, 12)))
      OR r.pub_id = l.pub_id)
GROUP BY r.pub_id, r.record_id, l.registry_id
