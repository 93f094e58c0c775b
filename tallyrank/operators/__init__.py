"""DataFrame -> DataFrame building blocks: key,value parsing, exact sums and
counts, tuple concatenation, ranking (global, per group, skew-safe full
ranking, suffix maxima, comparisons), K-headed list handling, headline
extraction and a keyed table fed by deliveries."""
