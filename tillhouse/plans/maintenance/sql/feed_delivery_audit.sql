-- Repeated, late and untimed rows per feed and batch.
WITH arrivals AS (
  SELECT 'orderline_changes' AS feed, batch_no, seq, ts FROM orderline_changes
  UNION ALL SELECT 'price_updates', batch_no, seq, ts FROM price_updates
), checked AS (
  SELECT *, seq < (SELECT max(seq) FROM arrivals e WHERE e.feed = a.feed AND e.batch_no < a.batch_no) AS late
  FROM arrivals a
)
SELECT feed, batch_no, count(*) AS n_rows, count(DISTINCT seq) AS n_changes,
       count(DISTINCT seq) FILTER (late) AS n_late,
       count(DISTINCT seq) FILTER (ts IS NULL) AS n_untimed, min(seq) AS min_seq, max(seq) AS max_seq
FROM checked GROUP BY ALL
