-- Works of a reportable type reported since the lookback cutoff (2025-10-01 for
-- as_of 2027-01-01) with a funder grant and a lab-affiliated user.
SELECT DISTINCT p.pub_id, p.pub_type
FROM publication p
JOIN grant_link gl ON gl.pub_id = p.pub_id
JOIN funding_grant g ON g.grant_id = gl.grant_id AND lower(g.funder_name) LIKE '%usdoe%'
JOIN user_link ul ON ul.pub_id = p.pub_id
JOIN lab_user u ON u.user_id = ul.user_id AND lower(u.primary_group) LIKE '%kxl%'
WHERE lower(rtrim(p.pub_type)) IN ('book', 'chapter', 'conference papers', 'internet publication',
                                   'journal article', 'poster', 'report')
  AND p.reporting_date IS NOT NULL
  AND p.reporting_date >= DATE '2025-10-01'
