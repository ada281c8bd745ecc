"""Column expressions: ratios, indicators, tiers, risk rules, message rules."""
