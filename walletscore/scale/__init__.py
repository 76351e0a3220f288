"""Building blocks that keep joins, filters and quantiles efficient on large and skewed tables."""
