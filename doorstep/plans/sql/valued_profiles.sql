-- Shared step: the profiles, with whether their lifetime value is in the top quartile.
SELECT *, customer_lifetime_value >= quantile_cont(customer_lifetime_value, 0.75) OVER () AS high_ltv FROM shopper_profiles
