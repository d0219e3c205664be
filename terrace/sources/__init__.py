"""Where rows come from and go to: Parquet inputs, landing folders and catalog tables."""
