WITH located AS (
    SELECT *, CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN 2 * 6373 * asin(sqrt(
        sin(radians(latitude - 51.49757) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(51.49757)) * sin(radians(longitude + 0.13585) / 2) ** 2)) END AS distance_km
    FROM listings
), cells AS (
    SELECT listing_id, distance_km, data_split = 'train' AS is_train, unnest(range(6)) AS place,
        unnest([guests_included, accommodates, bathrooms, bedrooms, beds, distance_km]) AS value
    FROM located
), filled AS (
    SELECT * REPLACE (CASE
        WHEN isfinite(value) THEN value
        WHEN place = 2 THEN median(value) FILTER (is_train AND isfinite(value)) OVER (PARTITION BY place)
        WHEN place IN (3, 4) THEN avg(value) FILTER (is_train AND isfinite(value)) OVER (PARTITION BY place) END AS value)
    FROM cells
), ranges AS (
    SELECT place, min(value) AS low, max(value) AS high FROM filled WHERE is_train GROUP BY place
)
SELECT listing_id, distance_km, list(coalesce((value - low) / nullif(high - low, 0), 0) ORDER BY place) AS scaled
FROM filled LEFT JOIN ranges USING (place) GROUP BY ALL
