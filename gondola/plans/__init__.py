"""The ETL pipeline: stage raw files, load the dimensions, then load the facts."""
