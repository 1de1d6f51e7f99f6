-- The date that the text column dt spells as yyyyMMdd, or null.
CASE WHEN regexp_full_match(dt, '[0-9]{8}') AND NOT starts_with(dt, '0000')
    THEN CAST(try_strptime(dt, '%Y%m%d') AS DATE)
END
