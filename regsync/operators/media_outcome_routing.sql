-- Ledger action per media reply: 404 marks deleted, 409 keeps, all else refreshes.
WITH latest AS (
  SELECT DISTINCT request_key, stage, pub_id, registry_id, status, body
  FROM registry_response r
  WHERE received_at = (SELECT max(received_at) FROM registry_response x WHERE x.request_key = r.request_key)
), parsed AS (
  SELECT request_key, stage, registry_id,
         CASE WHEN json_valid(body) THEN status END AS code
  FROM latest WHERE stage IN ('new_media', 'media_update')
)
SELECT request_key, stage, registry_id, code,
  CASE WHEN stage = 'media_update' AND code = 404 THEN 'mark_deleted'
       WHEN stage = 'media_update' AND code = 409 THEN 'keep'
       ELSE 'refresh' END AS action
FROM parsed
