SELECT column_name, item, count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, item)::INT AS position
FROM policy_headers UNPIVOT (item FOR column_name IN (
    business, product, status, bill_freq, bill_channel, pay_plan, renewal_type, territory,
    major_class, sales_channel))
GROUP BY column_name, item
