WITH entries AS (
    SELECT coalesce(('0x' || md5(host_id::VARCHAR)[:8])::BIGINT % 3, 0) AS fold_no, price, unnest(range(4)) AS feature_no,
        unnest([accommodates::DOUBLE, bathrooms, bedrooms, beds]) AS given
    FROM listings WHERE data_split = 'train' AND isfinite(price)
), trials AS (
    SELECT *, CASE WHEN isfinite(given) THEN given END AS known, fold_no <> held_out AS is_fit
    FROM entries, range(3) AS folds(held_out), range(2) AS fills(fill_no)
), gaps AS (
    SELECT held_out, fill_no, feature_no, if(fill_no = 0, median(known), avg(known)) AS filling
    FROM trials WHERE is_fit GROUP BY held_out, fill_no, feature_no
), filled AS (
    SELECT *, coalesce(known, filling) AS x FROM trials JOIN gaps USING (held_out, fill_no, feature_no)
), lines AS (
    SELECT held_out, fill_no, feature_no, avg(x) AS mean_x, avg(price) AS mean_price,
        coalesce(covar_pop(x, price) / nullif(var_pop(x), 0), 0) AS slope
    FROM filled WHERE is_fit GROUP BY ALL
), losses AS (
    SELECT held_out, fill_no, feature_no,
        sqrt(avg((price - mean_price - slope * (x - mean_x)) ^ 2) FILTER (NOT is_fit)) AS loss
    FROM filled JOIN lines USING (held_out, fill_no, feature_no) GROUP BY ALL
)
SELECT ['median', 'mean'][fill_no + 1] AS fill, ['accommodates', 'bathrooms', 'bedrooms', 'beds'][feature_no + 1] AS feature,
    list(loss ORDER BY held_out) AS fold_losses, avg(loss) AS mean_loss, sqrt(var_samp(loss) / count(loss)) AS standard_error,
    row_number() OVER (ORDER BY round(avg(loss), 9), fill_no, feature_no) = 1 AS is_best
FROM losses GROUP BY fill_no, feature_no
