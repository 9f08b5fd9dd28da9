"""Named jobs of (spark, data_dir) over the raw tables, with reference SQL beside them."""
