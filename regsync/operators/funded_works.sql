-- Works linked to grants whose funder contains 'USDOE' (any case), with the number of such grants.
SELECT gl.pub_id, count(DISTINCT gl.grant_id) AS matching_grants
FROM grant_link gl
JOIN funding_grant g ON g.grant_id = gl.grant_id
WHERE lower(g.funder_name) LIKE '%usdoe%'
  AND gl.pub_id IN (SELECT pub_id FROM publication)
GROUP BY gl.pub_id
