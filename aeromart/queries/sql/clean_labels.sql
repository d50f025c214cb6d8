SELECT coalesce(indicator_name, '') AS raw_label, plain_label(raw_label) AS clean_label,
       count(*) AS row_count
FROM incoming_rows GROUP BY raw_label
