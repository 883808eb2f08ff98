-- Each request once, with its paging parameters read as numbers and brought into range.
SELECT * EXCLUDE (numbers), greatest(numbers[1], 1) AS page_no, greatest(numbers[2], 0) AS row_offset,
       if(numbers[3] BETWEEN 1 AND 100, numbers[3], 20) AS page_size
FROM (
    SELECT DISTINCT *, [
        if(regexp_full_match(text, '[+-]?[0-9]{1,9}'), try_cast(text AS INT), 0)
        FOR text IN [page_param, offset_param, limit_param]
    ] AS numbers
    FROM api_requests
)
