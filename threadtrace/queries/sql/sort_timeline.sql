SELECT row_number() OVER (ORDER BY hour) AS position, * FROM ${timeline_activity}
