"""DataFrame-level operators: group features, imputation, binning, encoding,
scaling, profiling, metrics and votes."""
