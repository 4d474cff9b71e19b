-- The first five raw lake rows by file name, arrival, then the other columns.
SELECT * FROM metadatalake
ORDER BY filename NULLS FIRST, received_at NULLS FIRST, station NULLS FIRST, network NULLS FIRST,
         starttime NULLS FIRST, endtime NULLS FIRST, npts NULLS FIRST, delta NULLS FIRST, sampling_rate NULLS FIRST,
         calib NULLS FIRST
LIMIT 5
