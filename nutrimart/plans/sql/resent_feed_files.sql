-- Export files whose lines (numbers and texts) repeat an earlier-named file's exactly.
WITH f AS (
  SELECT feed_file, count(*) AS n_lines,
         string_agg(CAST(line_no AS VARCHAR) || chr(9) || line, chr(10) ORDER BY line_no) AS body
  FROM product_feed GROUP BY feed_file
),
g AS (SELECT n_lines, body, min(feed_file) AS same_as FROM f GROUP BY n_lines, body)
SELECT f.feed_file, g.same_as, f.n_lines
FROM f JOIN g ON f.n_lines = g.n_lines AND f.body = g.body
WHERE f.feed_file <> g.same_as
