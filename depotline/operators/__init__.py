"""DataFrame-to-DataFrame building blocks: cleaning, deduplication, measures, ranking."""
