WITH typed AS (
    SELECT *, nullif(regexp_extract(split_part(upper(zipcode), ' ', 1), '[A-Z]+[0-9]+'), '') AS district FROM listings
), districts AS (
    SELECT district, (row_number() OVER (ORDER BY district) - 1)::INT AS district_id
    FROM typed WHERE data_split = 'train' AND district IS NOT NULL GROUP BY district
), kinds AS (
    SELECT property_type, min(listing_id) AS first_seen
    FROM listings WHERE data_split = 'train' AND property_type IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT *, (SELECT coalesce(list(property_type ORDER BY first_seen), []) FROM kinds) AS known FROM typed
)
SELECT listing_id, district, district_id,
    list_transform(known, lambda kind: (kind IS NOT DISTINCT FROM property_type)::INT) AS property_one_hot
FROM listed LEFT JOIN districts USING (district)
