WITH purchases AS (
    SELECT DISTINCT o_custkey AS customer_id, l_shipdate::DATE AS sale_date, l_partkey AS item_id,
        l_quantity AS quantity, l_extendedprice AS selling_price,
        -l_extendedprice * l_tax AS other_discount,
        -l_extendedprice * l_discount AS coupon_discount
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE l_shipdate IS NOT NULL AND o_custkey IS NOT NULL
), coupons AS (
    SELECT p_partkey AS item_id, p_size AS coupon_id FROM part WHERE p_size <= 40
    UNION ALL
    SELECT p_partkey, 50 + p_size FROM part WHERE p_type = 'PROMO' AND p_size IS NOT NULL
), priced AS (
    SELECT customer_id, sale_date, day(sale_date)::INT AS date_d, month(sale_date)::INT AS date_m,
        week(sale_date)::INT AS date_w, item_id, p_brand AS brand, p_type AS category,
        right(p_brand, 1) AS brand_type, coupon_id, quantity, selling_price, other_discount,
        coupon_discount, if(coupon_discount >= 0, 0, 1) AS discount_bin,
        selling_price - other_discount - coupon_discount AS marked_price,
        (marked_price - selling_price) / nullif(selling_price, 0) AS disc_percent,
        marked_price / nullif(quantity, 0) AS price_per_quan,
        marked_price / nullif(selling_price, 0) AS marked_by_sale
    FROM purchases LEFT JOIN coupons USING (item_id) LEFT JOIN part ON p_partkey = item_id
)
SELECT *, count(coupon_id) OVER same_day AS coupons_acquired,
    count(item_id) OVER same_day AS items_bought,
    coalesce(sum(disc_percent) OVER same_day, 0) AS tot_disc,
    items_bought - coupons_acquired AS coupon_to_item
FROM priced WINDOW same_day AS (PARTITION BY customer_id, sale_date)
