SELECT * EXCLUDE (burst_threshold_seconds) FROM ${burst_activity}
