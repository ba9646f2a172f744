WITH runs AS (
    SELECT *,
           row_number() OVER w AS run,
           lag(committed_at) OVER w AS previous
    FROM load_ledger
    WHERE feed = 'capacity' AND committed_at IS NOT NULL
    WINDOW w AS (PARTITION BY file_name ORDER BY committed_at, load_id)
)
SELECT r.load_id, r.file_name, r.committed_at, r.hospitals_inserted, r.hospitals_updated, r.facts_inserted,
       r.rows_rejected, r.run, count(s.load_id) AS restarts
FROM runs r
LEFT JOIN load_ledger s
  ON s.feed = 'capacity' AND s.committed_at IS NULL AND s.file_name = r.file_name
 AND s.started_at < r.committed_at AND (r.run = 1 OR s.started_at >= r.previous)
GROUP BY ALL
