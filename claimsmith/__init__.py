"""Medical-claims analytics on Spark: staging, a claim-line star schema,
type-2 history, feature tables, data-quality checks and incremental loads."""
