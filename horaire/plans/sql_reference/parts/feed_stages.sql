-- Feed lines split into CSV fields, each data line paired with its file's header names.
WITH split_lines AS (
    SELECT feed_id, file_name, line_no,
        list_transform(
            regexp_extract_all(CASE WHEN line_no = 1 THEN regexp_replace(text, '^\x{FEFF}', '') ELSE text END,
                               '(?:^|,)("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
            lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                      THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM feed_files
), headed AS (
    SELECT d.feed_id, d.file_name, d.line_no, d.fields, h.fields AS header
    FROM split_lines d LEFT JOIN split_lines h
      ON h.feed_id = d.feed_id AND h.file_name = d.file_name AND h.line_no = 1
    WHERE d.line_no > 1
)
