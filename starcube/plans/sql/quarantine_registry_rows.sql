-- Registry rows rejected by cleaning, with the first failing field.
SELECT station, network, from_raw,
       CASE WHEN NOT (lat_raw IS NULL OR lat_raw = '???' OR regexp_full_match(regexp_replace(lat_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) THEN 'lat_raw'
            WHEN NOT (long_raw IS NULL OR long_raw = '???' OR regexp_full_match(regexp_replace(long_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) THEN 'long_raw'
            WHEN NOT (alt_raw IS NULL OR alt_raw = '???' OR regexp_full_match(regexp_replace(alt_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) THEN 'alt_raw'
            WHEN NOT (from_raw IS NULL OR CASE WHEN regexp_full_match(CAST(from_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(from_raw AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL) THEN 'from_raw'
            ELSE 'to_raw' END AS reason
FROM data_provider
WHERE NOT ((lat_raw IS NULL OR lat_raw = '???' OR regexp_full_match(regexp_replace(lat_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AND (long_raw IS NULL OR long_raw = '???' OR regexp_full_match(regexp_replace(long_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AND (alt_raw IS NULL OR alt_raw = '???' OR regexp_full_match(regexp_replace(alt_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AND (from_raw IS NULL OR CASE WHEN regexp_full_match(CAST(from_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(from_raw AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL) AND (to_raw IS NULL OR CASE WHEN regexp_full_match(CAST(to_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(to_raw AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL))
