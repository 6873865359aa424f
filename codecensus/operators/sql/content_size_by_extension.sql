SELECT CASE WHEN strpos(substr(regexp_extract(sample_path, '[^/]*$'), 2), '.') > 0 THEN lower(regexp_extract(regexp_extract(sample_path, '[^/]*$'), '[^.]*$')) END AS extension, count(*) AS files, count(*) FILTER (WHERE "binary") AS binary_files,
       sum(size)::BIGINT AS total_size, avg(size)::DOUBLE AS avg_size, max(size) AS max_size
FROM contents GROUP BY 1
