SELECT l_returnflag, count(DISTINCT [date_trunc('month', l_shipdate)]) AS n_chunks, count(*) AS n,
    avg(l_extendedprice) AS mean_price, var_pop(l_extendedprice) AS var_price
FROM lineitem WHERE isfinite(l_extendedprice) GROUP BY l_returnflag
