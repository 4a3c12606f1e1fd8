"""Column-level building blocks: bands and labels, exact measures, feed field parsing."""
