SELECT * FROM judged_runs
