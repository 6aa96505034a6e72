"""Multi-sample analyses over per-sample genotypes."""
