"""hoopframe: basketball box-score analytics as Spark DataFrame operators.

Raw deliveries (cumulative CSV snapshots, downloaded game and schedule pages)
become a typed team-game table; season sums become possession-based
efficiency metrics, home/away splits, leaderboards and comparison reports.
Every operator is a plain ``DataFrame -> DataFrame`` function that chains
with ``DataFrame.transform`` and runs over any number of leagues and seasons.
"""

__version__ = "0.1.0"
