WITH template AS (
    SELECT listing_id, row_number() OVER (ORDER BY listing_id) - 1 AS row_index FROM listings WHERE data_split = 'test'
), totals AS (
    SELECT o_totalprice AS attached, row_number() OVER (ORDER BY o_orderkey) - 1 AS row_index FROM orders
)
SELECT listing_id, row_index, attached FROM template LEFT JOIN totals USING (row_index)
