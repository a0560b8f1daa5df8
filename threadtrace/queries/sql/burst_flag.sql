SELECT *, coalesce(time_gap_seconds <= 60, false) AS is_burst_message FROM ${time_gaps}
