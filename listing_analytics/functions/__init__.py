"""Column-level building blocks: text rules, JSON record tests, scores and line formats."""
