-- The first condition that applies to each work, on its way from the catalog to the registry.
WITH works AS (
  SELECT DISTINCT p.pub_id
  FROM publication p
  JOIN grant_link gl ON gl.pub_id = p.pub_id
  JOIN funding_grant g ON g.grant_id = gl.grant_id AND lower(g.funder_name) LIKE '%usdoe%'
  JOIN user_link ul ON ul.pub_id = p.pub_id
  JOIN lab_user u ON u.user_id = ul.user_id AND lower(u.primary_group) LIKE '%kxl%'
  WHERE lower(rtrim(p.pub_type)) IN ('book', 'chapter', 'conference papers', 'internet publication',
                                     'journal article', 'poster', 'report')
    AND p.reporting_date >= DATE '2025-10-01'
), latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY pub_id ORDER BY record_id DESC) AS rn
    FROM pub_record r
    WHERE lower(rtrim(source)) = 'campusrepo' AND created_when >= TIMESTAMP '2025-10-01 00:00:00'
  ) x WHERE rn = 1
), files AS (
  SELECT record_id, bool_or(embargo_release_date IS NULL OR embargo_release_date < TIMESTAMP '2027-01-01 00:00:00') AS open
  FROM record_file
  WHERE filename IS NOT NULL AND file_url IS NOT NULL AND file_key IS NOT NULL AND lower(file_key) NOT LIKE '%/supp/%'
  GROUP BY record_id
), sent AS (
  SELECT pub_id, max(registry_id) AS registry_id FROM ledger GROUP BY pub_id
), reg AS (
  SELECT DISTINCT registry_id, hidden_flag, workflow_status FROM registry_record
)
SELECT p.pub_id, s.registry_id,
  CASE WHEN reg.hidden_flag THEN 'hidden'
       WHEN reg.workflow_status = 'R' THEN 'released'
       WHEN s.registry_id IS NOT NULL THEN 'submitted'
       WHEN p.pub_id NOT IN (SELECT pub_id FROM works) THEN 'not reportable'
       WHEN l.record_id IS NULL THEN 'no recent deposit'
       WHEN f.record_id IS NULL THEN 'no file'
       WHEN NOT f.open THEN 'embargoed'
       WHEN EXISTS (SELECT 1 FROM ledger x WHERE lower(rtrim(l.doi)) = lower(rtrim(x.doi))
                    OR lower(rtrim(l.repo_id)) = lower(rtrim(substring(x.ark, 12)))) THEN 'known'
       ELSE 'ready' END AS status
FROM publication p
LEFT JOIN sent s ON s.pub_id = p.pub_id
LEFT JOIN reg ON reg.registry_id = s.registry_id
LEFT JOIN latest l ON l.pub_id = p.pub_id
LEFT JOIN files f ON f.record_id = l.record_id
