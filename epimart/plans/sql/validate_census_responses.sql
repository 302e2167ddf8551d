-- Per census response: data rows, header, missing expected names, rows of the wrong width.
SELECT r.response_id,
       COUNT(*) FILTER (WHERE r.row_no > 0) AS data_rows,
       bool_or(r.row_no = 0) AS has_header,
       CAST(COALESCE(MAX(h.missing), 12) AS BIGINT) AS missing_columns,
       COUNT(*) FILTER (WHERE r.row_no > 0 AND len(r.cells) <> h.width) AS short_rows,
       bool_or(r.row_no = 0) AND COALESCE(MAX(h.missing), 12) = 0
           AND COUNT(*) FILTER (WHERE r.row_no > 0 AND len(r.cells) <> h.width) = 0 AS valid
FROM census_rows r
LEFT JOIN (
    SELECT response_id, len(cells) AS width,
           12 - len(list_intersect(['NAME', 'B01003_001E', 'B19013_001E', 'B01002_001E',
                                    'B02001_002E', 'B02001_003E', 'B02001_005E', 'B03003_003E',
                                    'B17001_002E', 'B01001_006E', 'state', 'county'], cells))
               AS missing
    FROM census_rows WHERE row_no = 0
) h ON h.response_id = r.response_id
GROUP BY r.response_id
