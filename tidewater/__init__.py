"""tidewater: layered data-lake pipelines on Spark.

Three flows share one library:

* orders  - customer and order exports are cleaned into typed Parquet tables,
            summarized by customer and by country, and reconciled;
* ratings - movie and rating files move through bronze, silver and gold
            layers (genre averages, top movies per decade);
* sales   - daily sales files and exchange-rate payloads become a USD fact
            table and a date-partitioned export, with quality checks.

Everything is expressed with the DataFrame and SQL APIs so that Catalyst
plans it; Python only composes plans and moves metadata (paths, dates).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
