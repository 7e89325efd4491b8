-- Distinct site records first submitted on or after 2024-06-01.
SELECT count(DISTINCT registry_id) AS total
FROM registry_record
WHERE site_ownership_code = 'KXNLSCH' AND date_first_submitted >= DATE '2024-06-01'
