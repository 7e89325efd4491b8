-- Eligible works x latest repository record x unembargoed primary files.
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
)
SELECT DISTINCT w.pub_id, l.record_id, l.repo_id, l.doi, f.filename, f.file_extension,
       f.size AS file_size, l.modified_when AS record_modified_when
FROM works w
JOIN latest l ON l.pub_id = w.pub_id
JOIN record_file f ON f.record_id = l.record_id
WHERE f.filename IS NOT NULL AND f.file_url IS NOT NULL AND f.file_key IS NOT NULL
  AND lower(f.file_key) NOT LIKE '%/supp/%'
  AND (f.embargo_release_date IS NULL OR f.embargo_release_date < TIMESTAMP '2027-01-01 00:00:00')
