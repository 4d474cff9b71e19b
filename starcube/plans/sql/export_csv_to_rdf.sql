-- Each named feature typed as a geographic feature, IRI from the name template.
WITH features AS (
    SELECT DISTINCT regexp_replace(CAST(name AS VARCHAR), '^\s+|\s+$', '', 'g') AS name FROM weather_features
),
graph AS (
    SELECT DISTINCT 'http://example.org/weather/' || list_aggregate(list_transform(string_split(name, ''), lambda c: CASE WHEN regexp_full_match(c, '[A-Za-z0-9._~-]') OR (unicode(c) >= 160 AND NOT (unicode(c) BETWEEN 55296 AND 63743) AND NOT (unicode(c) BETWEEN 64976 AND 65007) AND NOT (unicode(c) BETWEEN 65520 AND 65535)) THEN c
         ELSE regexp_replace(upper(hex(encode(c))), '(..)', '%\1', 'g') END), 'string_agg', '') AS subject,
           'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS predicate,
           'http://www.opengis.net/ont/geosparql#Feature' AS object, 'iri' AS kind,
           CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang
    FROM features WHERE name IS NOT NULL AND name <> ''
)
SELECT * FROM graph
