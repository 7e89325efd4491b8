-- Placeholder texts '', 'None' and 'Null' become NULL in the ledger's text columns.
SELECT id, registry_id, pub_id,
  CASE WHEN doi IN ('', 'None', 'Null') THEN NULL ELSE doi END AS doi,
  CASE WHEN ark IN ('', 'None', 'Null') THEN NULL ELSE ark END AS ark,
  CASE WHEN repo_id IN ('', 'None', 'Null') THEN NULL ELSE repo_id END AS repo_id,
  CASE WHEN md5 IN ('', 'None', 'Null') THEN NULL ELSE md5 END AS md5,
  CASE WHEN filename IN ('', 'None', 'Null') THEN NULL ELSE filename END AS filename,
  CASE WHEN report_number IN ('', 'None', 'Null') THEN NULL ELSE report_number END AS report_number,
  CASE WHEN registry_doi IN ('', 'None', 'Null') THEN NULL ELSE registry_doi END AS registry_doi
FROM ledger
