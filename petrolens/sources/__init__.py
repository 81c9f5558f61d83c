"""Readers: raw Parquet tables, the country CSV file, workbook folders and the price feed."""
