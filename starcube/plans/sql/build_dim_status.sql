-- The two status members and their keys.
SELECT status, sha256(status) AS status_key FROM (VALUES ('ativo'), ('apagado')) AS t(status)
