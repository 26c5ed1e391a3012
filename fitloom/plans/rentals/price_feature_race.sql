WITH entries AS (
    SELECT ('0x' || md5(host_id::VARCHAR)[:8])::BIGINT % 3 = 0 AS is_test,
        ('0x' || md5(host_id::VARCHAR)[9:16])::BIGINT / 2 ^ 32 AS draw, price, unnest(range(4)) AS feature_no,
        unnest([accommodates::DOUBLE, bathrooms, bedrooms, beds]) AS given
    FROM listings WHERE data_split = 'train' AND isfinite(price)
), trials AS (
    SELECT *, CASE WHEN isfinite(given) THEN given END AS known, NOT is_test AND draw < 2 ^ (heat_no - 3) AS is_fit
    FROM entries, range(1, 4) AS heats(heat_no), range(2) AS fills(fill_no)
), gaps AS (
    SELECT heat_no, fill_no, feature_no, if(fill_no = 0, median(known), avg(known)) AS filling
    FROM trials WHERE is_fit GROUP BY heat_no, fill_no, feature_no
), filled AS (
    SELECT *, coalesce(known, filling) AS x FROM trials JOIN gaps USING (heat_no, fill_no, feature_no)
), lines AS (
    SELECT heat_no, fill_no, feature_no, avg(x) AS mean_x, avg(price) AS mean_price,
        coalesce(covar_pop(x, price) / nullif(var_pop(x), 0), 0) AS slope
    FROM filled WHERE is_fit GROUP BY ALL
), losses AS (
    SELECT heat_no, 4 * fill_no + feature_no AS setting_no, sqrt(avg((price - mean_price - slope * (x - mean_x)) ^ 2)) AS loss
    FROM filled JOIN lines USING (heat_no, fill_no, feature_no) WHERE is_test GROUP BY ALL
), first_heat AS (
    SELECT *, row_number() OVER (ORDER BY round(loss, 9), setting_no) AS place FROM losses WHERE heat_no = 1
), second_heat AS (
    SELECT *, row_number() OVER (ORDER BY round(loss, 9), setting_no) AS place FROM losses
    WHERE heat_no = 2 AND setting_no IN (SELECT setting_no FROM first_heat WHERE place <= 4)
), last_heat AS (
    SELECT *, row_number() OVER (ORDER BY round(loss, 9), setting_no) AS place FROM losses
    WHERE heat_no = 3 AND setting_no IN (SELECT setting_no FROM second_heat WHERE place <= 2)
)
SELECT ['median', 'mean'][setting_no // 4 + 1] AS fill,
    ['accommodates', 'bathrooms', 'bedrooms', 'beds'][setting_no % 4 + 1] AS feature,
    heat_no, 2 ^ (heat_no - 3) AS share, loss, place, heat_no = 3 AND place = 1 AS is_best
FROM (FROM first_heat UNION ALL FROM second_heat UNION ALL FROM last_heat)
