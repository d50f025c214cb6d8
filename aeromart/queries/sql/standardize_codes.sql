-- uses: clean_labels
SELECT clean_label, label_code(clean_label) AS indicator_code, sum(row_count)::BIGINT AS row_count
FROM clean_labels GROUP BY clean_label
