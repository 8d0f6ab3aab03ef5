"""End-to-end batch jobs over a folder of Parquet tables, one function per job."""
