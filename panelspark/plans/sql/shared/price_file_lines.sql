-- The non-blank lines of each price file, numbered from 0 and cut into unquoted fields.
WITH files AS (
    SELECT file_path,
           list_filter(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: trim(line) <> '') AS lines
    FROM price_files
    WHERE regexp_full_match(file_path, 'Asset_[^/]*\.csv')
), lines AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM files
)
SELECT file_path, line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
FROM lines
