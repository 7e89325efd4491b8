-- Per work, the repository record with the highest id among those created since the cutoff.
SELECT pub_id, record_id, repo_id, doi, created_when, modified_when
FROM (
  SELECT r.*, row_number() OVER (PARTITION BY pub_id ORDER BY record_id DESC) AS rn
  FROM pub_record r
  WHERE lower(rtrim(source)) = 'campusrepo' AND created_when >= TIMESTAMP '2025-10-01 00:00:00'
) x
WHERE rn = 1
