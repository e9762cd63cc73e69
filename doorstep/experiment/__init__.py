"""A/B test of the per-order intervention policy: design, population, metrics, guardrails and launch decision."""
