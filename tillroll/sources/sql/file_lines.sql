-- Each delivered file with its header's names and its non-empty later lines.
SELECT
    file_id,
    CASE WHEN header = '' THEN [] ELSE list_transform(
        string_split(lower(header), ','), lambda name: regexp_replace(name, '^"(.*)"$', '\1'))
    END AS names,
    list_filter(lines[2:], lambda line: line <> '') AS lines
FROM (
    SELECT
        file_id,
        regexp_split_to_array(content, '\r?\n') AS lines,
        regexp_replace(lines[1], '^\x{FEFF}', '') AS header
    FROM order_files
)
