"""DataFrame-to-DataFrame steps of the warehouse: normalisation, loading, checks and reports."""
