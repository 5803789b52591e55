-- Records absent from a run day between their first and last present days.
WITH l AS (SELECT DISTINCT id, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS d FROM landing_records WHERE id IS NOT NULL),
days AS (SELECT DISTINCT d FROM l),
p AS (SELECT id, min(d) AS first_seen, max(d) AS last_seen, count(*) AS n FROM l GROUP BY id)
SELECT id, CAST((SELECT count(*) FROM days WHERE days.d BETWEEN p.first_seen AND p.last_seen) - n AS INTEGER) AS gaps,
       first_seen, last_seen FROM p
WHERE (SELECT count(*) FROM days WHERE days.d BETWEEN p.first_seen AND p.last_seen) > n
