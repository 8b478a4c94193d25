-- History folder of every run that wrote history, collisions flagged.
WITH p AS (
    SELECT r.run_id, r.config_name,
           CASE WHEN suffix(c.hist_path, '/') THEN c.hist_path ELSE c.hist_path || '/' END
               || strftime(r.started_at, 'year=%Y/month=%m/day=%d/%H%M%S') AS history_path
    FROM report_runs r JOIN report_configs c USING (config_name)
    WHERE r.wrote_history)
SELECT run_id, config_name, history_path, count(*) OVER (PARTITION BY history_path) > 1 AS collides FROM p
