"""Change data sources: Parquet tables, CSV change files and their input folder."""
