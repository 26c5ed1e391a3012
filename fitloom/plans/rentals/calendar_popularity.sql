SELECT listing_id,
    count(*) FILTER (available = 'f') AS busy_days,
    count(*) FILTER (available = 't') AS free_days,
    CASE WHEN free_days > 0 THEN busy_days / free_days WHEN busy_days > 0 THEN 1 END AS popularity,
    (max(calendar_date) - min(calendar_date))::INT AS presence_days,
    (max(max(calendar_date)) OVER () - max(calendar_date))::INT AS days_before_latest
FROM listing_calendar GROUP BY listing_id
