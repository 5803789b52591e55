-- Records whose stored revision numbers are not exactly 1..n.
WITH c AS (SELECT id, revision_number AS r, count(*) AS c FROM record_history WHERE id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT id, sum(c) AS n, max(r) AS mx, count(*) FILTER (WHERE c > 1) AS rep FROM c GROUP BY id),
m AS (SELECT k.id, k.n - count(c.r) FILTER (WHERE c.r BETWEEN 1 AND k.n) AS missing FROM k JOIN c USING (id) GROUP BY k.id, k.n)
SELECT id, CAST(n AS INTEGER) AS rows, CAST(mx AS INTEGER) AS max_revision, CAST(rep AS INTEGER) AS repeated,
       CAST(missing AS INTEGER) AS missing
FROM k JOIN m USING (id) WHERE rep > 0 OR missing > 0
