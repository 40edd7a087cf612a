"""tessera: table profiling, cleaning, feature preparation and k-means segmentation on Spark.

Every operator takes and returns Spark DataFrames. Operators that learn from
data (fences, column pruning, scalers, k-means) split into a *fit* step that
returns small, bounded state and a lazy *transform* that applies it as plain
column expressions, so the heavy work always stays in Spark.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
