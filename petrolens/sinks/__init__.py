"""Writers: versioned tables with clustered layouts, JDBC tables, first-wins merges and backfills."""
