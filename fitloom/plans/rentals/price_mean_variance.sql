SELECT count(*) AS n, avg(price) AS mean_price, var_pop(price) AS var_price FROM listings WHERE isfinite(price)
