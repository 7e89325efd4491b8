-- Every ledger row with repo_id recomputed from the ark.
SELECT id, registry_id, pub_id, doi, ark, substring(ark, 12) AS repo_id, md5, modified_when, filename,
       size, media_response_code, media_id, media_file_id, media_deleted, date_stamp, report_number,
       registry_doi
FROM ledger
