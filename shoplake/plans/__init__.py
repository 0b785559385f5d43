"""The warehouse's jobs, layer by layer, as functions from DataFrames to DataFrames."""
