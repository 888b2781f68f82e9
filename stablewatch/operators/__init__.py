"""Reusable relational building blocks: size-checked lookups, point-in-time
(as-of) joins, validity intervals, latest-row-per-key, top-k and graph walks."""
