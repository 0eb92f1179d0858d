"""Relational building blocks used by the jobs: projections, filters, lookups,
aggregates, orderings and data tests. Each is a thin, declarative composition
of DataFrame operations so Catalyst can optimise across them."""
