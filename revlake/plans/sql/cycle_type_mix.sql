-- Current records per type of cycle with their share.
WITH cur AS ({current_rows})
SELECT type_of_cycle, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY 1
