"""Domain analyses: each function maps input DataFrames and parameters to a lazy DataFrame;
each ``run_*`` function reads its tables from a data folder and runs one analysis."""
