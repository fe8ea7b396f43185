"""Writers for keyed output tables on Parquet."""
