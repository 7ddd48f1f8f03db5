"""Generic DataFrame transformations for keyed daily time series."""
