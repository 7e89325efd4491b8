-- Per request key, the reply with the latest received_at.
SELECT DISTINCT request_key, stage, pub_id, registry_id, status, body, received_at
FROM registry_response r
WHERE received_at = (SELECT max(received_at) FROM registry_response x WHERE x.request_key = r.request_key)
