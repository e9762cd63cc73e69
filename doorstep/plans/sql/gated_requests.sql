-- Shared step: the checkout requests, with whether their app can show the fee screen.
SELECT *, coalesce(
    regexp_full_match(app_version, '[0-9]+(\.[0-9]+){0,2}') AND try_cast(split_part(app_version, '.', 1) AS DOUBLE) >= 7, false
) AS supported
FROM checkout_requests
