-- Every weather line with its trimmed fields, its number in the file and its verdict.
SELECT *,
       row_number() OVER (PARTITION BY spot_id, file_name ORDER BY line_id) AS line_number,
       CASE WHEN fields = [''] OR fields[1] = 'validdate' THEN 'skipped'
            WHEN len(fields) <> 9 THEN 'field_count'
            WHEN strftime(try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                 IS DISTINCT FROM fields[1] THEN 'bad_time'
            WHEN NOT list_bool_and([regexp_full_match(f, '(-?[0-9]+([.][0-9]+)?)?') FOR f IN fields[2:]])
                 THEN 'bad_number'
            ELSE 'valid'
       END AS verdict
FROM (
    SELECT *, [trim(f, ' ' || chr(13)) FOR f IN string_split(line_text, ';')] AS fields
    FROM weather_lines
)
