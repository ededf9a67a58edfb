-- Runs started on or after 2024-12-24 (seven days before 2024-12-31).
SELECT * FROM model_runs WHERE started_at >= TIMESTAMP '2024-12-24 00:00:00'
