"""Complete jobs. Each public job takes ``(spark, data_dir)`` -- the folder holding the warehouse tables -- and
returns a DataFrame; the transformation itself is a separate function of DataFrames that can be reused and tested
on rows built by hand."""
