-- The unquoted fields of every line of "lines" that is not skipped; null if its quoting is broken.
SELECT line_id, file_name, line_no,
       if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
          [nullif(if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2]), '')
           FOR cell IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')],
          NULL) AS cells
FROM (SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM lines)
WHERE line_no <> 1 AND line <> ''
