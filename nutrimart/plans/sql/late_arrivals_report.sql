-- Per arrival file: rows, rows edited more than a day before arrival, largest lateness.
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n_rows,
  count(CASE WHEN epoch(arrived_at) - epoch(modified_at) > 86400 THEN 1 END) AS n_late,
  CAST(max(epoch(arrived_at) - epoch(modified_at)) AS BIGINT) AS max_lateness_s
FROM feature_arrivals GROUP BY file_name
