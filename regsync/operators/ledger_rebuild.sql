-- The site's registry records as ledger rows, led back to the catalog by their ark.
WITH r AS (
  SELECT DISTINCT registry_id, date_first_submitted, doi,
         (SELECT min(i.value) FROM (SELECT unnest(identifiers) AS i) x WHERE i.value LIKE 'ark:/99999/%') AS ark,
         (SELECT count(*) FROM (SELECT unnest(m.files) AS f FROM (SELECT unnest(media) AS m) y) z
          WHERE f.url <> '') AS files
  FROM registry_record WHERE site_ownership_code = 'KXNLSCH'
), c AS (
  SELECT *, lower(rtrim(repo_id)) AS k, row_number() OVER (PARTITION BY lower(rtrim(repo_id)) ORDER BY record_id DESC) AS rn
  FROM pub_record WHERE lower(rtrim(source)) = 'campusrepo' AND repo_id IS NOT NULL
)
SELECT r.registry_id, c.pub_id, c.doi, r.ark, substring(r.ark, 12) AS repo_id,
       CAST(r.date_first_submitted AS TIMESTAMP) AS modified_when, r.date_first_submitted AS date_stamp,
       CASE WHEN r.doi NOT IN ('', 'None') THEN r.doi END AS registry_doi,
       CASE WHEN r.files > 0 THEN 200 END AS media_response_code
FROM r LEFT JOIN c ON c.rn = 1 AND c.k = lower(rtrim(substring(r.ark, 12)))
