-- The faults of "lines" against the column names and kinds in "layout". A number as kind is a text width.
WITH split AS {{line_cells}},
fields AS (
    SELECT line_id, file_name, line_no, unnest(cells) AS cell,
           unnest((SELECT map_keys(kinds) FROM layout)) AS column_name,
           unnest((SELECT map_values(kinds) FROM layout)) AS kind
    FROM split
    WHERE len(cells) = (SELECT cardinality(kinds) FROM layout)
), judged AS (
    SELECT line_id, file_name, line_no, column_name,
           CASE WHEN cell IS NULL THEN if(column_name = 'order_number', 'missing_key', NULL)
                WHEN length(cell) > try_cast(kind AS INTEGER) THEN 'too_long'
                WHEN kind = 'date' THEN
                    if(regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_cast(bare AS DATE) >= DATE '0001-01-01', NULL, 'unparsable')
                WHEN kind = 'int' AND NOT regexp_full_match(bare, '[+-]?[0-9]+') THEN 'unparsable'
                WHEN kind IN ('decimal', 'double') AND NOT regexp_full_match(bare, '[+-]?[0-9]+([.][0-9]+)?')
                    THEN 'unparsable'
                WHEN kind = 'int' AND try_cast(bare AS INTEGER) IS NULL THEN 'out_of_range'
                WHEN kind = 'double' AND isfinite(try_cast(bare AS DOUBLE)) IS NOT TRUE THEN 'out_of_range'
                WHEN kind = 'decimal'
                     AND (try_cast(regexp_extract(bare, '[0-9]+([.][0-9]{1,3})?') AS DECIMAL(18, 3)) < 9999.995)
                         IS NOT TRUE THEN 'out_of_range'
           END AS reason
    FROM (SELECT *, trim(cell, ' ') AS bare FROM fields)
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, file_name, line_no, NULL, 'malformed'
FROM split
WHERE len(cells) IS DISTINCT FROM (SELECT cardinality(kinds) FROM layout)
