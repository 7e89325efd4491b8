-- Registry page and DOI link per registry id.
SELECT DISTINCT registry_id,
  'https://registry.example.gov/record/' || registry_id AS record_url,
  'https://doi.org/' || doi AS doi_url
FROM registry_record
