"""Column-level building blocks: text normalisation, analysis and parsing."""
