"""Column expressions: decoding, calendar parts, KPI aggregates, machine rules."""
