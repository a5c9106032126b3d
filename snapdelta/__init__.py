"""snapdelta: Spark jobs for daily snapshots of cumulative engagement counters.

The library turns daily snapshot files of per-video view, like and comment
counters into a canonical store, and derives growth, rankings, genre and
upload summaries, archive audits and comment statistics from it.  Every
operator takes and returns Spark DataFrames, so whole jobs stay one lazy
plan that Catalyst optimizes and a cluster runs in parallel.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
