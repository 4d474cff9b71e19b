-- The three permission pairs and their keys.
SELECT required_role, anonymize, sha256(required_role || '|' || anonymize) AS permissions_key
FROM (VALUES ('leitor', 'sim'), ('admin', 'nao'), ('leitor', 'nao')) AS t(required_role, anonymize)
