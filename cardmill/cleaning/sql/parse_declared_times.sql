SELECT row_pos,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first' ELSE 'none' END AS layout,
       coalesce(iso, month_first, day_first) AS parsed_at
FROM (
    SELECT row_pos, $time(created_at) AS iso, $strip(created_at) AS written,
           CASE WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}( \d\d:\d\d:\d\d)?') AND written[7:10] > '0000'
                THEN try_strptime(written, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) END AS month_first,
           CASE WHEN regexp_full_match(written, '\d\d\.\d\d\.\d{4}( \d\d:\d\d:\d\d)?') AND written[7:10] > '0000'
                THEN try_strptime(written, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y']) END AS day_first
    FROM stg_transactions
)
