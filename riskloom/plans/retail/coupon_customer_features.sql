SELECT customer_id,
    count(date_d) AS F_date_d_count, count(DISTINCT date_d) AS F_date_d_nunique,
    count(date_m) AS F_date_m_count, count(DISTINCT date_m) AS F_date_m_nunique,
    count(date_w) AS F_date_w_count, count(DISTINCT date_w) AS F_date_w_nunique,
    count(item_id) AS F_item_id_count, count(DISTINCT item_id) AS F_item_id_nunique,
    count(coupon_id) AS F_coupon_id_count, count(DISTINCT coupon_id) AS F_coupon_id_nunique,
    count(brand) AS F_brand_count, count(DISTINCT brand) AS F_brand_nunique,
    count(category) AS F_category_count, count(DISTINCT category) AS F_category_nunique,
    count(brand_type) AS F_brand_type_count, count(DISTINCT brand_type) AS F_brand_type_nunique,
    avg(quantity) AS F_quantity_mean, max(quantity) AS F_quantity_max,
    min(quantity) AS F_quantity_min,
    coalesce(sum(quantity), 0) AS F_quantity_sum,
    stddev_samp(quantity) AS F_quantity_std,
    avg(selling_price) AS F_selling_price_mean, max(selling_price) AS F_selling_price_max,
    min(selling_price) AS F_selling_price_min,
    coalesce(sum(selling_price), 0) AS F_selling_price_sum,
    stddev_samp(selling_price) AS F_selling_price_std,
    avg(other_discount) AS F_other_discount_mean, max(other_discount) AS F_other_discount_max,
    min(other_discount) AS F_other_discount_min,
    coalesce(sum(other_discount), 0) AS F_other_discount_sum,
    stddev_samp(other_discount) AS F_other_discount_std,
    avg(coupon_discount) AS F_coupon_discount_mean, max(coupon_discount) AS F_coupon_discount_max,
    min(coupon_discount) AS F_coupon_discount_min,
    coalesce(sum(coupon_discount), 0) AS F_coupon_discount_sum,
    stddev_samp(coupon_discount) AS F_coupon_discount_std,
    avg(marked_price) AS F_marked_price_mean, max(marked_price) AS F_marked_price_max,
    min(marked_price) AS F_marked_price_min,
    coalesce(sum(marked_price), 0) AS F_marked_price_sum,
    stddev_samp(marked_price) AS F_marked_price_std,
    avg(disc_percent) AS F_disc_percent_mean, max(disc_percent) AS F_disc_percent_max,
    min(disc_percent) AS F_disc_percent_min,
    coalesce(sum(disc_percent), 0) AS F_disc_percent_sum,
    stddev_samp(disc_percent) AS F_disc_percent_std,
    avg(price_per_quan) AS F_price_per_quan_mean, max(price_per_quan) AS F_price_per_quan_max,
    min(price_per_quan) AS F_price_per_quan_min,
    coalesce(sum(price_per_quan), 0) AS F_price_per_quan_sum,
    stddev_samp(price_per_quan) AS F_price_per_quan_std,
    avg(marked_by_sale) AS F_marked_by_sale_mean, max(marked_by_sale) AS F_marked_by_sale_max,
    min(marked_by_sale) AS F_marked_by_sale_min,
    coalesce(sum(marked_by_sale), 0) AS F_marked_by_sale_sum,
    stddev_samp(marked_by_sale) AS F_marked_by_sale_std,
    avg(tot_disc) AS F_tot_disc_mean, max(tot_disc) AS F_tot_disc_max,
    min(tot_disc) AS F_tot_disc_min,
    coalesce(sum(tot_disc), 0) AS F_tot_disc_sum,
    stddev_samp(tot_disc) AS F_tot_disc_std,
    avg(discount_bin) AS F_discount_bin_mean, max(discount_bin) AS F_discount_bin_max,
    min(discount_bin) AS F_discount_bin_min,
    sum(discount_bin)::BIGINT AS F_discount_bin_sum,
    stddev_samp(discount_bin) AS F_discount_bin_std,
    median(discount_bin::DOUBLE) AS F_discount_bin_quantile,
    avg(coupons_acquired) AS F_coupons_acquired_mean, max(coupons_acquired) AS F_coupons_acquired_max,
    min(coupons_acquired) AS F_coupons_acquired_min,
    sum(coupons_acquired)::BIGINT AS F_coupons_acquired_sum,
    stddev_samp(coupons_acquired) AS F_coupons_acquired_std,
    median(coupons_acquired::DOUBLE) AS F_coupons_acquired_quantile,
    avg(items_bought) AS F_items_bought_mean, max(items_bought) AS F_items_bought_max,
    min(items_bought) AS F_items_bought_min,
    sum(items_bought)::BIGINT AS F_items_bought_sum,
    stddev_samp(items_bought) AS F_items_bought_std,
    median(items_bought::DOUBLE) AS F_items_bought_quantile,
    avg(coupon_to_item) AS F_coupon_to_item_mean, max(coupon_to_item) AS F_coupon_to_item_max,
    min(coupon_to_item) AS F_coupon_to_item_min,
    sum(coupon_to_item)::BIGINT AS F_coupon_to_item_sum,
    stddev_samp(coupon_to_item) AS F_coupon_to_item_std,
    median(coupon_to_item::DOUBLE) AS F_coupon_to_item_quantile
FROM $coupon_transactions
GROUP BY customer_id
