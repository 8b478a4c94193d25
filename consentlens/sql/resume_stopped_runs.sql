-- Configurations whose last run did not succeed, with the restart action.
SELECT config_name, run_id, status,
       CASE WHEN wrote_history AND NOT coalesce(wrote_current, false) THEN 'publish_current' ELSE 'rerun' END AS action
FROM (SELECT *, row_number() OVER (PARTITION BY config_name ORDER BY started_at DESC, run_id DESC) AS rn
      FROM report_runs)
WHERE rn = 1 AND status <> 'succeeded'
