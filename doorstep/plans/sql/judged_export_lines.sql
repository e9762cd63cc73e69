-- Shared step: every export line that is neither empty nor a header, with its fields and what is wrong with it.
WITH split AS (
    SELECT *,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){28}') AS well_formed,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM order_csv_lines
    WHERE raw_line <> '' AND split_part(raw_line, ',', 1) NOT IN ('order_id', '"order_id"')
), typed_columns (place, name, kind) AS (
    VALUES (3, 'order_date', 'time'), (5, 'pincode', 'int'), (6, 'order_value_inr', 'bigint'),
        (7, 'cart_value', 'bigint'), (8, 'discount_amount', 'bigint'), (9, 'shipping_fee', 'bigint'),
        (17, 'delivery_distance_km', 'double'), (18, 'delivery_attempts', 'int'), (19, 'user_tenure_days', 'int'),
        (20, 'historical_orders', 'bigint'), (21, 'historical_rto_count', 'bigint'),
        (22, 'historical_rto_rate', 'double'), (23, 'customer_lifetime_value', 'bigint'),
        (24, 'previous_cod_orders', 'bigint'), (25, 'previous_cod_rtos', 'bigint'),
        (26, 'is_first_order', 'boolean'), (28, 'rto_status', 'boolean')
), cells AS (
    SELECT line_id, unnest(f) AS cell, generate_subscripts(f, 1) AS place
    FROM split WHERE well_formed AND f[1] IS NOT NULL
), unfit AS (
    SELECT line_id, arg_min(name, place) AS bad_column
    FROM cells JOIN typed_columns USING (place)
    WHERE cell IS NOT NULL AND CASE kind
        WHEN 'time' THEN strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell
        WHEN 'int' THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(cell, '[0-9eE.+-]+') AND isfinite(try_cast(cell AS DOUBLE))
        ELSE lower(cell) IN ('true', 'false')
    END IS NOT TRUE
    GROUP BY line_id
)
SELECT line_id, file_name, raw_line, f, bad_column,
    CASE WHEN NOT well_formed THEN 'field_count' WHEN f[1] IS NULL THEN 'missing_order_id'
        WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
FROM split LEFT JOIN unfit USING (line_id)
