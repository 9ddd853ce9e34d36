"""DataFrame operators: cleaning, data-quality audits, enrichment, KPI views and dashboard measures."""
