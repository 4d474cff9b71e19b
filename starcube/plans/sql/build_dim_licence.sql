-- The two licences with their description, access URL and key.
SELECT licence_type, description, url, sha256(licence_type) AS licence_key
FROM (VALUES ('Creative Commons BY 2.0 Brasil', 'Permite copiar, distribuir e adaptar a obra, inclusive para fins comerciais, desde que o autor original seja creditado.', 'https://creativecommons.org/licenses/by/2.0/br/'), ('MIT License', 'Permite usar, copiar, modificar e distribuir o software livremente, desde que o aviso de direitos autorais e esta permissão acompanhem as cópias.', 'https://opensource.org/licenses/MIT')) AS t(licence_type, description, url)
