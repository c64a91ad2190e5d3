-- Squared-Euclidean silhouette of embeddings grouped by label, by brute force over all pairs.
WITH p AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE embedding IS NOT NULL),
d AS (
  SELECT x.vec_id, x.label AS own, y.label AS other,
         list_sum(list_transform(list_zip(x.v, y.v), lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS d2
  FROM p x JOIN p y ON x.vec_id <> y.vec_id
),
m AS (SELECT vec_id, own, other, avg(d2) AS md FROM d GROUP BY ALL),
ab AS (
  SELECT vec_id, own,
         max(CASE WHEN other IS NOT DISTINCT FROM own THEN md END) AS a,
         min(CASE WHEN other IS DISTINCT FROM own THEN md END) AS b
  FROM m GROUP BY vec_id, own
),
s AS (
  SELECT p.vec_id, CASE WHEN ab.a IS NULL OR greatest(ab.a, ab.b) = 0 THEN 0.0
                        ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
  FROM p LEFT JOIN ab ON ab.vec_id = p.vec_id
)
SELECT count(*) AS n_rows, (SELECT count(DISTINCT coalesce(CAST(label AS VARCHAR), '<null>')) FROM p) AS n_clusters,
       avg(s) AS silhouette
FROM s
