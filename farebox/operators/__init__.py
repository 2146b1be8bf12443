"""DataFrame-to-DataFrame operators: filters, dedup, lookups, reports,
audits, sketches, zone graphs, player rollups and models."""
