"""Column-level building blocks: item scoring, banding, lookups and time parts."""
