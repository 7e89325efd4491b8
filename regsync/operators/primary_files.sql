-- Distinct named files with a URL whose key is present and not supplemental.
SELECT DISTINCT record_id, file_key, filename, file_extension, size, file_url, embargo_release_date
FROM record_file
WHERE filename IS NOT NULL AND file_url IS NOT NULL AND file_key IS NOT NULL
  AND lower(file_key) NOT LIKE '%/supp/%'
