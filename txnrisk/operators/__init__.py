"""DataFrame-to-DataFrame operators: schema, profiling, ranking, features,
models, evaluation, monitoring, request records and CSV uploads."""
