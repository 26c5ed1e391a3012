SELECT event_type, count(*) AS n, avg(value) AS mean_value, var_pop(value) AS var_value
FROM events WHERE isfinite(value) GROUP BY event_type
