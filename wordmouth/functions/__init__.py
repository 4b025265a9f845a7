"""Column-level functions: text normalisation, tokens, times, buckets and token lists."""
