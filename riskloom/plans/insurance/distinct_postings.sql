SELECT DISTINCT * REPLACE (
    rtrim(sub_code, ' ') AS sub_code,
    rtrim(sub_type, ' ') AS sub_type,
    rtrim(batch_code, ' ') AS batch_code)
FROM ledger_entries
