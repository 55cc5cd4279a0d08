WITH split AS (
    SELECT line_id, csv_text, '^("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)$' AS two_fields,
           list_transform([regexp_extract(csv_text, two_fields, 1), regexp_extract(csv_text, two_fields, 2)],
                          lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM training_lines
)
SELECT line_id,
       CASE WHEN coalesce(csv_text, '') = '' THEN 'blank'
            WHEN NOT regexp_matches(csv_text, two_fields) THEN 'malformed'
            WHEN fields[1] = 'description' AND fields[2] IN ('category', 'category_num') THEN 'header'
            WHEN fields[1] = '' THEN 'no_description'
            WHEN c.class_num IS NULL THEN 'bad_label'
            ELSE 'ok' END AS status,
       if(status = 'ok', fields[1], NULL) AS description,
       if(status = 'ok', c.category, NULL) AS category,
       if(status = 'ok', c.class_num, NULL) AS class_num
FROM split LEFT JOIN {{classes}} c ON fields[2] IN (c.category, c.class_num::VARCHAR)
