"""The eight business data marts and the dashboards, lookups and rankings built on them."""
